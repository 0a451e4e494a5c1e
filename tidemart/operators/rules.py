"""Routing rules held in the configuration database.

Dimension rules (``table_process_dim``) name a source table, the sink table,
the comma list of columns to keep and the row-key column. Fact rules
(``table_process_dwd``) name a source table, an operation type, the sink topic
and the columns to keep. Rules arrive as change events, so the rule set at any
moment is the latest event per rule key, with deletes removing the rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.operators.cdc import row_image, source_table

DIM_RULE_TABLE = "table_process_dim"
FACT_RULE_TABLE = "table_process_dwd"

# Operation words a fact rule may use, mapped to change-event operations.
RULE_TYPE_WORDS = {"insert": "c", "update": "u", "delete": "d"}


def column_list(spec: Column) -> Column:
    """The comma list of a rule as an array; names are exact, no trimming."""
    return F.split(spec, ",")


def keep_columns(image: Column, columns: Column) -> Column:
    """``image`` restricted to the keys listed in ``columns`` (an array)."""
    return F.map_filter(image, lambda k, v: F.array_contains(columns, k))


def dim_rule_events(config_changes: DataFrame) -> DataFrame:
    """Dimension rule events with their image and key (``source_table``)."""
    ev = config_changes.filter(source_table() == F.lit(DIM_RULE_TABLE))
    return ev.select("seq", "ts_ms", "op", row_image().alias("image")).select(
        "seq", "ts_ms", "op", F.col("image")["source_table"].alias("source_table"), "image")


def current_dim_rules(config_changes: DataFrame) -> DataFrame:
    """Dimension rules in force after all rule events.

    Per source table the latest event by (``ts_ms``, ``seq``) wins; a final
    delete removes the rule. ``accepted`` is false for a rule whose column list
    omits its row key: such a rule makes no table.
    """
    ev = dim_rule_events(config_changes).filter(F.col("source_table").isNotNull())
    last = (ev.groupBy("source_table")
            .agg(F.max_by(F.struct("op", "image"), F.struct("ts_ms", "seq")).alias("r"))
            .filter(F.col("r.op") != "d"))
    img = F.col("r.image")
    columns = column_list(img["sink_columns"])
    return last.select(
        "source_table",
        img["sink_table"].alias("sink_table"),
        img["sink_columns"].alias("sink_columns"),
        img["sink_row_key"].alias("sink_row_key"),
        columns.alias("columns"),
        F.coalesce(F.array_contains(columns, img["sink_row_key"]), F.lit(False)).alias("accepted"),
    )


def fact_rule_type(word: Column) -> Column:
    """A rule's operation word as a change operation (insert/update/delete -> c/u/d)."""
    expr = word
    for text, op in RULE_TYPE_WORDS.items():
        expr = F.when(word == F.lit(text), F.lit(op)).otherwise(expr)
    return expr


def fact_rule_versions(config_changes: DataFrame) -> DataFrame:
    """Every version of every fact rule with the span of capture time it is in force.

    A version is in force for events with ``valid_from <= ts_ms < valid_to``;
    removals are kept as versions with ``removed`` true so that they end the
    previous version's span. Rule events are few (one per rule edit), so the
    window that orders them per rule key is small.
    """
    from pyspark.sql import Window

    ev = config_changes.filter(source_table() == F.lit(FACT_RULE_TABLE))
    img = row_image()
    ev = ev.select(
        "seq", "ts_ms", "op",
        img["source_table"].alias("source_table"),
        fact_rule_type(img["source_type"]).alias("rule_op"),
        img["sink_table"].alias("sink_table"),
        column_list(img["sink_columns"]).alias("columns"),
    ).filter(F.col("source_table").isNotNull() & F.col("rule_op").isNotNull())
    w = Window.partitionBy("source_table", "rule_op").orderBy("ts_ms", "seq")
    return ev.select(
        "source_table", "rule_op", "sink_table", "columns",
        (F.col("op") == "d").alias("removed"),
        F.col("ts_ms").alias("valid_from"),
        F.lead("ts_ms").over(w).alias("valid_to"),
    )
