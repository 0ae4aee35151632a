"""Data-quality checks: threshold rules, alerts, target constraints and note widths.

All rules of a profile are evaluated in one aggregation per batch (a ``count_if`` per
rule, partially aggregated on the map side), then unpivoted to one row per rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsload import spec
from obsload.functions.rules import limit_value, python_limit


@dataclass(frozen=True)
class Rule:
    rule_name: str
    column_name: str
    limit_text: str | None
    limit: float


def rule_validation(rules: DataFrame) -> DataFrame:
    """One row per configured rule with its limit read as a float and whether it is usable."""
    lv = limit_value("limit_text")
    return rules.select(
        "profile",
        "rule_name",
        lv.alias("limit_value"),
        (lv.isNotNull() & F.col("column_name").isin(*spec.RULE_COLUMNS)).alias("valid"),
    )


def load_profile(rules: DataFrame, profile: str = spec.DEFAULT_PROFILE) -> list[Rule]:
    """Validate every rule of ``profile`` and return them; any invalid rule raises."""
    rows = rules.where(F.col("profile") == F.lit(profile)).dropDuplicates(["profile", "rule_name"]).collect()
    out = []
    for r in sorted(rows, key=lambda r: r["rule_name"]):
        if r["column_name"] not in spec.RULE_COLUMNS:
            raise ValueError(f"rule {r['rule_name']!r} checks an unknown column {r['column_name']!r}")
        out.append(Rule(r["rule_name"], r["column_name"], r["limit_text"], python_limit(r["limit_text"])))
    return out


def _above(rule: Rule) -> Column:
    c = F.col(rule.column_name)
    return (c > F.lit(rule.limit).cast("float")) & ~F.isnan(c)


def rule_counts(clean: DataFrame, rules: list[Rule], by: list[str] = ("process_date",)) -> DataFrame:
    """Per group of ``by`` (all rows when empty) and rule: rows strictly above the limit.

    Columns: ``by``, rule_name, column_name, limit_text, limit_value, n_records."""
    by = list(by)
    if not rules:
        schema = ", ".join([f"{b} string" for b in by] + ["rule_name string", "column_name string", "limit_text string", "limit_value float", "n_records bigint"])
        return clean.sparkSession.createDataFrame([], schema)
    aggs = [F.count_if(_above(r)).alias(f"_n{i}") for i, r in enumerate(rules)]
    counted = clean.groupBy(*by).agg(*aggs) if by else clean.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.rule_name).alias("rule_name"),
                    F.lit(r.column_name).alias("column_name"),
                    F.lit(r.limit_text).cast("string").alias("limit_text"),
                    F.lit(r.limit).cast("float").alias("limit_value"),
                    F.col(f"_n{i}").cast("long").alias("n_records"),
                )
                for i, r in enumerate(rules)
            ]
        )
    ).alias("_r")
    return counted.select(*by, stacked).select(*by, "_r.*")


def alert_rows(counts: DataFrame) -> DataFrame:
    """Alert rows for the rule counts above zero: subject and message per rule."""
    subject = F.coalesce(*[F.when(F.col("rule_name") == k, F.lit(v)) for k, v in spec.RULE_SUBJECTS.items()])
    label = F.coalesce(*[F.when(F.col("rule_name") == k, F.lit(v)) for k, v in spec.RULE_LABELS.items()])
    return counts.where(F.col("n_records") > 0).select(
        "process_date",
        F.col("rule_name").alias("rule"),
        F.col("limit_text").alias("threshold"),
        "n_records",
        subject.alias("subject"),
        F.format_string("%s of %s exceeded for %d record(s)", label, F.col("limit_text"), F.col("n_records")).alias("body"),
    )


def single_rule_alert(clean: DataFrame, process_date: str, rule_name: str, column: str, limit_text: str) -> DataFrame:
    """The alert row of one rule on one clean batch, or no row when nothing exceeds it."""
    rule = Rule(rule_name, column, limit_text, python_limit(limit_text))
    counts = rule_counts(clean, [rule], by=[]).withColumn("process_date", F.lit(spec.date_text(process_date)))
    return alert_rows(counts).select("process_date", "threshold", "n_records", "subject", "body")


def constraint_violations(rows: DataFrame, mode: str = "chars", width: int = spec.TEXT_WIDTH) -> DataFrame:
    """Per target column: NULLs in NOT NULL columns and text wider than ``width``.

    ``mode`` is ``chars`` (code points) or ``bytes`` (UTF-8).  Columns with no violation
    give no row."""
    if mode not in ("chars", "bytes"):
        raise ValueError("mode must be 'chars' or 'bytes'")
    width_of = F.char_length if mode == "chars" else F.octet_length
    aggs = []
    for c in spec.TARGET_COLUMNS:
        n_null = F.count_if(F.col(c).isNull()) if c in spec.TARGET_NOT_NULL else F.lit(0).cast("long")
        n_long = F.count_if(width_of(F.col(c)) > F.lit(width)) if c in spec.TARGET_TEXT else F.lit(0).cast("long")
        aggs += [n_null.alias(f"{c}__null"), n_long.alias(f"{c}__long")]
    counted = rows.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").cast("long").alias("n_null"),
                    F.col(f"{c}__long").cast("long").alias("n_too_long"),
                )
                for c in spec.TARGET_COLUMNS
            ]
        )
    ).alias("_v")
    return counted.select(stacked).select("_v.*").where((F.col("n_null") > 0) | (F.col("n_too_long") > 0))
