"""Composable DataFrame operators of the cleaning job."""
