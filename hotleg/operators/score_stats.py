"""Statistics over scored events.

Rule statistics pre-aggregate events by combination of fired rules. These combinations have low
cardinality, so later steps work on a small table regardless of the size of the history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from hotleg.functions.columns import alias_columns, explode_records
from hotleg.functions.numbers import rounded_ratio
from hotleg.functions.text import split_names
from hotleg.operators.scoring import risk_level, risk_score, with_rule_flags
from hotleg.plant import RISK_LEVELS, DEFAULT_RULES, Rule
from hotleg.schema import REACTOR, SEQ
from hotleg.sources.storage import checkpoint_to_shared_dir

EMPTY_HISTORY_MESSAGE = "Nothing has been scored yet."
_OUTCOME_COLUMNS = ("triggered_rules", "score", "risk_level")


def score_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the event count and the exact mean, min and max score."""
    return {
        "total_events": F.count("*"),
        "avg_score": rounded_ratio(F.sum("score"), F.count("*"), 2),
        "min_score": F.min("score"),
        "max_score": F.max("score"),
    }


def level_count_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the event count at each risk level."""
    return {level: count_if(col("risk_level") == level) for level in RISK_LEVELS}


def summarize_scores(
    scored: DataFrame, *group_cols: str, order: str = SEQ
) -> DataFrame:
    """Summarize scores per group or overall, with the alert count and first top-scoring event."""
    per_score = scored.groupBy(*group_cols, "score").agg(
        F.count("*").alias("events"),
        count_if("is_alert").alias("alerts"),
        F.min(order).alias(order),
    )
    total_events = coalesce(F.sum("events"), lit(0))
    return per_score.groupBy(*group_cols).agg(
        total_events.alias("total_events"),
        rounded_ratio(F.sum(col("score") * col("events")), total_events, 2).alias(
            "avg_score"
        ),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        coalesce(F.sum("alerts"), lit(0)).alias("alert_events"),
        max_by(order, "score").alias(f"worst_{order}"),
    )


def risk_distribution(scored: DataFrame) -> DataFrame:
    """Return the count and share of events at each risk level, including levels with no events."""
    counts = scored.agg(
        F.count("*").alias("all"), *alias_columns(level_count_aggregates())
    )
    return counts.select(
        explode_records(
            {
                "risk_level": lit(level),
                "events": col(level),
                "share": try_divide(level, "all"),
            }
            for level in RISK_LEVELS
        )
    )


def compute_score_counters(
    events: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return score statistics, level counts and rule firing counts as ``(section, name, amount)``.

    This is a single global aggregation, so it can run on a stream with one row of state.
    """
    flagged, flags = with_rule_flags(events, rules)
    scored = flagged.withColumn("score", risk_score(flags))
    # Avoid count_if: it aliases each flag in the plan, and planning time doubles with every alias.
    rule_counts = [(rule.id, F.count(when(flag, 1))) for rule, flag in flags]
    metrics = [
        *[("summary", name, expr) for name, expr in score_aggregates().items()],
        *[("level", level, count) for level, count in level_count_aggregates().items()],
        *[("rule", rule_id, count) for rule_id, count in rule_counts],
    ]
    amounts = array(*[expr.cast("double") for _, _, expr in metrics]).alias("amounts")
    labels = lit([[section, name] for section, name, _ in metrics])[col("place")]
    counters = (
        scored.withColumn("risk_level", risk_level("score"))
        .agg(amounts)
        .select(posexplode("amounts").alias("place", "amount"))
    )
    labeled = counters.select(
        labels[0].alias("section"), labels[1].alias("name"), "amount"
    )
    return labeled.where((col("section") != "rule") | (col("amount") > 0))


def count_rule_firings(scored: DataFrame, order: str = SEQ) -> DataFrame:
    """Return the firing count, distinct reactor count and first event for each rule that fired.

    ``first_place`` is the rule's position among the rules that fired on that first event.
    """
    combinations = (
        scored.groupBy("triggered_rules", REACTOR)
        .agg(F.count("*").alias("events"), F.min(order).alias("event"))
        .select(
            "*", posexplode(split_names("triggered_rules")).alias("place", "rule_id")
        )
    )
    return combinations.groupBy("rule_id").agg(
        F.sum("events").alias("firings"),
        count_distinct(REACTOR).alias("reactors"),
        F.min("event").alias(f"first_{order}"),
        min_by("place", "event").alias("first_place"),
    )


def get_top_rules(scored: DataFrame, k: int = 10, order: str = SEQ) -> DataFrame:
    """Return the ``k`` most fired rules, ranked in ``place``. Ties go to the rule seen first."""
    counts = count_rule_firings(scored, order)
    sort_keys = [-col("firings"), col(f"first_{order}"), col("first_place")]
    entry = struct(
        struct(*sort_keys).alias("rank"), *counts.drop("first_place").columns
    )
    top_rules = (
        counts.orderBy(*sort_keys)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("best"))
    )
    ranked = top_rules.select(posexplode("best").alias("index", "entry"))
    return ranked.select(
        (col("index") + 1).cast("bigint").alias("place"), "entry.*"
    ).drop("rank")


def compute_rule_cooccurrence(scored: DataFrame) -> DataFrame:
    """Return co-occurring rule pairs with their ``lift``, the ratio of observed to expected count."""
    combinations = checkpoint_to_shared_dir(
        scored.groupBy("triggered_rules").agg(F.count("*").alias("events"))
    )
    firings = (
        combinations.withColumn("all", combinations.agg(F.sum("events")).scalar())
        .withColumn("rules", split_names("triggered_rules"))
        .select("*", posexplode("rules").alias("place", "rule"))
        .withColumn("firings", F.sum("events").over(Window.partitionBy("rule")))
    )
    reverse_window = Window.partitionBy("triggered_rules").orderBy(desc("place"))
    paired_rule = struct(col("rule").alias("rule_b"), col("firings").alias("firings_b"))
    later_rules = collect_list(paired_rule).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pairs = firings.withColumn("partners", later_rules).select("*", inline("partners"))
    firings_product = F.max("firings").cast("double") * F.max("firings_b")
    return pairs.groupBy(col("rule").alias("rule_a"), "rule_b").agg(
        F.sum("events").alias("together"),
        F.max("firings").alias("firings_a"),
        F.max("firings_b").alias("firings_b"),
        (F.sum("events").cast("double") * F.max("all") / firings_product).alias("lift"),
    )


def recent_events(
    history: DataFrame, *group_cols: str, n: int = 5, order: str = SEQ
) -> DataFrame:
    """Return the last ``n`` records by arrival, per group or overall; ``place`` 1 is the oldest.

    Spark applies the limit within each task before the shuffle, so large groups do not cause
    skew.
    """
    newest_first = Window.partitionBy(*group_cols).orderBy(desc(order))
    recent = history.withColumn("_age", row_number().over(newest_first)).where(
        col("_age") <= n
    )
    group_size = F.count("*").over(Window.partitionBy(*group_cols))
    return recent.withColumn("place", group_size + 1 - col("_age")).drop("_age")


def summarize_history(
    history: DataFrame, order: str = SEQ, n: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return the report inputs: the counts from :func:`merge_score_counts` and the last ``n`` records.

    One aggregation counts the events and finds ``n`` recent ones. The earliest of these is a lower
    bound for the last ``n`` records, so the scan that fetches them can skip older data.
    """
    bucket = pmod(F.hash(order), lit(4 * n))
    partial_counts = checkpoint_to_shared_dir(
        history.groupBy(*_OUTCOME_COLUMNS, bucket).agg(
            F.count("*").alias("events"),
            F.min(order).alias("first"),
            F.max(order).alias("last"),
        )
    )
    latest_rows = partial_counts.select("last").orderBy(desc("last")).take(n)
    candidates = (
        history.where(col(order) >= latest_rows[-1].last)
        if len(latest_rows) == n
        else history
    )
    return merge_score_counts(partial_counts), candidates.orderBy(desc(order)).limit(n)


def merge_score_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge partial counts into total ``events`` and earliest ``first`` per rule combination."""
    return partial_counts.groupBy(*_OUTCOME_COLUMNS).agg(
        F.sum("events").alias("events"), F.min("first").alias("first")
    )


def build_stats_report(
    history: DataFrame, order: str = SEQ, k: int = 10, n: int = 5
) -> DataFrame:
    """Build a one-row report of score statistics, risk distribution, top rules and recent events."""
    return build_report_from_summary(*summarize_history(history, order, n), order, k)


def build_report_from_summary(
    score_counts: DataFrame, recent_events: DataFrame, order: str = SEQ, k: int = 10
) -> DataFrame:
    """Build the :func:`build_stats_report` result from the output of :func:`summarize_history`."""

    def count_events_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("events"))))

    firings = score_counts.select(
        "*", posexplode(split_names("triggered_rules")).alias("place", "rule")
    )
    rule_counts = firings.groupBy("rule").agg(
        F.sum("events").alias("count"), F.min(struct("first", "place")).alias("seen")
    )
    entry = struct(-col("count"), "seen", struct("rule", "count").alias("shown"))
    top_rules = rule_counts.agg(F.slice(sort_array(collect_list(entry))["shown"], 1, k))
    records = recent_events.agg(
        sort_array(collect_list(struct(order, *recent_events.drop(order).columns)))
    )

    total = count_events_where(lit(True))
    level_counts = array(
        *[count_events_where(col("risk_level") == level) for level in RISK_LEVELS]
    )
    return score_counts.agg(
        total.alias("total_events"),
        rounded_ratio(F.sum(col("score") * col("events")), total, 2).alias("avg_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        map_from_arrays(lit(list(RISK_LEVELS)), level_counts).alias(
            "risk_distribution"
        ),
    ).withColumns(
        {"top_triggered_rules": top_rules.scalar(), "recent_events": records.scalar()}
    )


def flat_report(report: DataFrame, order: str = SEQ) -> DataFrame:
    """Flatten a :func:`build_stats_report` result, formatting arrays as strings like ``a:1,b:2``."""

    def format_array(array_col: str, *fields: str) -> Column:
        entries = transform(
            array_col, lambda record: concat_ws(":", *[record[name] for name in fields])
        )
        return array_join(entries, ",").alias(array_col)

    counts = {
        f"{level.lower()}_count": col("risk_distribution")[level]
        for level in RISK_LEVELS
    }
    return report.select(
        *("total_events", "avg_score", "max_score", "min_score"),
        *alias_columns(counts),
        format_array("top_triggered_rules", "rule", "count"),
        format_array("recent_events", order, "score", "risk_level"),
    )


def report_to_json(report: DataFrame) -> DataFrame:
    """Serialize a :func:`build_stats_report` result as one JSON document.

    For an empty history, the document contains only the total and a message.
    """
    records = transform(
        "recent_events",
        lambda record: record.withField(
            "triggered_rules", split_names(record["triggered_rules"])
        ),
    )
    report_json = to_json(struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"})
    empty_json = to_json(
        struct("total_events", lit(EMPTY_HISTORY_MESSAGE).alias("message"))
    )
    document = when(col("total_events") > 0, report_json).otherwise(empty_json)
    return report.withColumn("recent_events", records).select(
        document.alias("document")
    )
