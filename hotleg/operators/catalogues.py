"""Scoring against user-defined rule catalogues, which are supplied as data and may be invalid.

A catalogue table has one row per rule: ``rule_no``, ``rule_set``, ``rule_id``, ``points`` and a
list of ``conditions`` that must all hold. Catalogues of typical size are compiled into the query
plan to avoid a shuffle; larger ones are joined to the events.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    expr,
    forall,
    greatest,
    lit,
    map_from_arrays,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hotleg.functions.columns import is_true, alias_columns, explode_records, translate
from hotleg.functions.numbers import comparable
from hotleg.operators.joins import SALT, replicate_per_salt, add_salt
from hotleg.operators.scoring import risk_level, score_events
from hotleg.schema import REACTOR, SENSORS
from hotleg.session import COMPILED_CONDITIONS

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
_BUCKETS_PER_PARTITION = 4


def score_by_catalogues(
    events: DataFrame, catalogues: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one scored row per event and rule set, retaining the event's ``keep_cols``.

    Adds ``rule_set``, ``score``, ``risk_level``, ``triggered_rules`` and ``any_fired``. Invalid
    rules never fire.
    """
    rules = _prepare_rules(catalogues)
    return _with_scores(
        rules.fire(events.select(*keep_cols, *alias_columns(rules.evidence)))
    )


def compare_with_standard(readings: DataFrame, catalogues: DataFrame) -> DataFrame:
    """Count readings by rule set, standard risk level and custom risk level.

    Readings that are equivalent under the rules are pre-aggregated and scored once.
    """
    rules = _prepare_rules(catalogues)
    event_count = col("events")
    standard_score = col("score").alias("standard_score")
    grouped = score_events(readings).groupBy(
        REACTOR, standard_score, *alias_columns(rules.evidence)
    )
    scored = _with_scores(rules.fire(grouped.agg(count("*").alias("events"))))
    levels = {
        "standard_level": risk_level("standard_score"),
        "custom_level": col("risk_level"),
    }
    return scored.groupBy("rule_set", *alias_columns(levels)).agg(
        F.sum(event_count).alias("events"),
        count_distinct(REACTOR).alias("reactors"),
        F.sum(event_count * (col("score") - col("standard_score"))).alias(
            "score_change"
        ),
    )


class _CompiledRules:
    """Rules compiled to Spark expressions. ``evidence`` holds each event's fired rule indices."""

    def __init__(self, rules: Sequence[Row]) -> None:
        self._sets: dict[str, list[Row]] = {}
        for rule in sorted(rules, key=lambda rule: rule.rule_no):
            self._sets.setdefault(rule.rule_set, []).append(rule)
        self.evidence = {
            f"_fired_in_{set_index}": concat_ws(
                ",", *map(_rule_index_if_fired, range(len(rules_in_set)), rules_in_set)
            )
            for set_index, rules_in_set in enumerate(self._sets.values())
        }

    def fire(self, events: DataFrame) -> DataFrame:
        """Return one row per event and ``rule_set`` with its ``fired`` rules (null if none)."""

        def lookup_fired_rules(indices_col: str, rules: Sequence[Row]) -> Column:
            entries = [
                {"rule_id": lit(rule.rule_id), "points": lit(rule.points)}
                for rule in rules
            ]
            rule_array = array(*[struct(*alias_columns(entry)) for entry in entries])
            fired = transform(
                split(indices_col, ","), lambda place: rule_array[place.cast("int")]
            )
            return when(col(indices_col) != "", fired)

        per_set = explode_records(
            {"rule_set": lit(rule_set), "fired": lookup_fired_rules(indices_col, rules)}
            for indices_col, (rule_set, rules) in zip(self.evidence, self._sets.items())
        )
        return events.select("*", per_set).drop(*self.evidence)


class _JoinedRules:
    """Rules joined as data and evaluated on the executors. ``evidence`` holds all sensor values."""

    def __init__(self, rules: DataFrame) -> None:
        rule_struct = struct("rule_no", "rule_id", "points", "conditions")
        self._sets = rules.groupBy("rule_set").agg(
            sort_array(collect_list(rule_struct)).alias("_rules")
        )
        self.evidence = {"_sensors": array(*map(comparable, SENSORS))}

    def fire(self, events: DataFrame) -> DataFrame:
        """Pair each event with every rule set using a salted join, and add the ``fired`` rules."""

        def is_met(condition: Column) -> Column:
            value = map_from_arrays(lit(list(SENSORS)), "_sensors")[condition["sensor"]]
            predicates = {
                op: compare(value, condition["bound"])
                for op, compare in _COMPARISONS.items()
            }
            return is_true(translate(condition["op"], predicates))

        num_salts = _BUCKETS_PER_PARTITION * int(
            events.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        replicated_sets = replicate_per_salt(self._sets, num_salts).hint("merge")
        fired = F.filter("_rules", lambda rule: forall(rule["conditions"], is_met))
        joined = add_salt(events, struct("*"), num_salts).join(replicated_sets, SALT)
        return joined.withColumn("fired", fired).drop(SALT, "_rules", *self.evidence)


def _prepare_rules(catalogues: DataFrame) -> _CompiledRules | _JoinedRules:
    """Validate the rules and choose a strategy by size. Invalid rules get null ``conditions``."""

    def is_valid_condition(condition: Column) -> Column:
        is_supported = condition["sensor"].isin(*SENSORS) & condition["op"].isin(
            *_COMPARISONS
        )
        return is_true(is_supported & comparable(condition["bound"]).isNotNull())

    is_valid_rule = (size("conditions") > 0) & forall("conditions", is_valid_condition)
    rules = catalogues.select(
        "rule_no",
        "rule_set",
        "rule_id",
        coalesce("points", lit(0)).alias("points"),
        when(is_valid_rule, col("conditions")).alias("conditions"),
    )
    (num_conditions,) = rules.agg(F.sum(greatest(size("conditions"), lit(1)))).first()
    if num_conditions and num_conditions <= COMPILED_CONDITIONS.of(
        catalogues.sparkSession
    ):
        return _CompiledRules(rules.collect())
    return _JoinedRules(rules)


def _rule_index_if_fired(place: int, rule: Row) -> Column:
    """Return the rule's index ``place`` as a string if the rule fires, otherwise null.

    Sensors and operators are already allowlisted, so they are safe to interpolate into SQL.
    """
    predicates = [
        f"nanvl({sensor}, NULL) {op} double('{bound!r}')"
        for sensor, op, bound in rule.conditions or ()
    ]
    return expr(f"if({' AND '.join(predicates) or 'false'}, '{place}', NULL)")


def _with_scores(rule_results: DataFrame) -> DataFrame:
    zero = lit(0).cast("bigint")
    score_cols = {
        "score": coalesce(
            aggregate("fired.points", zero, lambda acc, x: acc + x), zero
        ),
        "triggered_rules": concat_ws(",", "fired.rule_id"),
        "any_fired": is_true(size("fired") > 0),
    }
    return (
        rule_results.withColumns(score_cols)
        .withColumn("risk_level", risk_level("score"))
        .drop("fired")
    )
