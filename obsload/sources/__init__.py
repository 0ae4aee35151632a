"""Readers: landed tables, recorded and live feed responses, landed JSON files, JDBC."""
