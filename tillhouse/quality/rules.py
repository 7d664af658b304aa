"""Declarative data quality rules, and a runner that evaluates any number of them in one Spark job."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tillhouse.functions.text import sql_literal
from tillhouse.operators.bloom import split_duplicate_candidates
from tillhouse.session import create_local_df

type Source = tuple[str, str]
"""A table name and a SQL expression evaluated on its rows."""

_IS_DUPLICATE = "if({rows} > 1, 1, 0)"


@dataclass(frozen=True)
class Rule:
    """A data quality test on a column.

    Rows of ``table`` are grouped by the SQL expression ``value`` and counted, ignoring null values.
    ``failures`` is a SQL template for the failure count of one value. It can reference ``{rows}``, the
    value's row count (possibly zero), and ``{parent_rows}``, its count in ``parent`` if the rule has one.
    """

    table: str
    column: str
    name: str
    value: str
    failures: str
    parent: Source | None = None

    @property
    def sources(self) -> list[Source]:
        return [(self.table, self.value), *([self.parent] if self.parent else [])]

    @property
    def tables(self) -> set[str]:
        return {table for table, _ in self.sources}

    def on_tables(self, name_map: Mapping[str, str]) -> "Rule":
        """Return a copy of the rule with its table names remapped."""
        return replace(
            self,
            table=name_map[self.table],
            parent=self.parent and (name_map[self.parent[0]], self.parent[1]),
        )


def condition_rule(table: str, column: str, name: str, failure_condition: str) -> Rule:
    """Build a rule that counts the rows matching the SQL predicate ``failure_condition``."""
    return Rule(table, column, name, f"if({failure_condition}, '', NULL)", "{rows}")


def not_null(table: str, column: str) -> Rule:
    return condition_rule(table, column, "not_null", f"{column} IS NULL")


def unique(table: str, column: str) -> Rule:
    """Build a rule that counts the non-null values occurring more than once."""
    return Rule(table, column, "unique", column, _IS_DUPLICATE)


def accepted_values(table: str, column: str, accepted: Iterable[str]) -> Rule:
    """Build a rule that counts the distinct non-null values not in ``accepted``."""
    literals = ", ".join(map(sql_literal, accepted))
    return Rule(
        table,
        column,
        "accepted_values",
        f"if({column} IN ({literals}), NULL, {column})",
        "least({rows}, 1)",
    )


def relationships(
    table: str, column: str, parent: str, parent_value: str, value: str | None = None
) -> Rule:
    """Build a rule that counts the rows whose non-null foreign key has no matching parent row.

    Both ``value`` and ``parent_value`` may be SQL expressions.
    """
    failures_sql = "if({parent_rows} > 0, 0, {rows})"
    return Rule(
        table,
        column,
        "relationships",
        value or column,
        failures_sql,
        (parent, parent_value),
    )


class RuleResult(NamedTuple):
    table_name: str
    column_name: str
    rule: str
    failures: int

    @property
    def passed(self) -> bool:
        return self.failures == 0


@dataclass(frozen=True)
class QualityReport:
    """The results of all evaluated rules."""

    outcomes: tuple[RuleResult, ...] = ()

    def __add__(self, other: "QualityReport") -> "QualityReport":
        return QualityReport(self.outcomes + other.outcomes)

    def __str__(self) -> str:
        failed_count = sum(not result.passed for result in self.outcomes)
        return f"{'PASS' if self.passed else 'FAIL'}: {failed_count} of {len(self.outcomes)} rules failed"

    @property
    def passed(self) -> bool:
        return not self.failed_tables

    @property
    def failed_tables(self) -> set[str]:
        return {result.table_name for result in self.outcomes if not result.passed}

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark,
            ((*result, result.passed) for result in self.outcomes),
            "table_name string, column_name string, rule string, failures long, passed boolean",
        )


def _group_sources_by_domain(rules: Sequence[Rule]) -> list[list[Source]]:
    """Group sources that are compared directly or transitively, so their values can be counted together."""
    domains: list[list[Source]] = []
    for rule in rules:
        overlapping = [
            domain for domain in domains if not set(domain).isdisjoint(rule.sources)
        ]
        domains = [domain for domain in domains if domain not in overlapping]
        domains.append(list(dict.fromkeys(chain(*overlapping, rule.sources))))
    return domains


def count_domain_values(
    tables: Mapping[str, DataFrame],
    domains: Sequence[Sequence[Source]],
    duplicates_only: Collection[Source] = (),
) -> DataFrame:
    """Return one row per ``domain`` and non-null value, with its count in the domain's n-th source as ``rows_<n>``.

    Each table is scanned once, and each value is shuffled once regardless of how many rules use it.
    Types are preserved by using one value column per data type. Map-side aggregation reduces a hot key
    in a child or parent table to one row per partition. String sources in ``duplicates_only`` are
    prefiltered by an extra scan that counts their hashes, which drops most values that occur only once.
    """
    exprs_by_table, source_types = defaultdict(list), {}
    for name, expr in chain(*domains):
        exprs_by_table[name].append(expr)
    for name, exprs in exprs_by_table.items():
        source_types |= {
            (name, expr): dtype
            for expr, (_, dtype) in zip(exprs, tables[name].selectExpr(*exprs).dtypes)
        }
    domain_types = [
        (
            source_types[domain[0]]
            if len({source_types[source] for source in domain}) == 1
            else "string"
        )
        for domain in domains
    ]
    value_cols = {
        dtype: f"value_{index}"
        for index, dtype in enumerate(dict.fromkeys(domain_types))
    }

    struct_exprs = defaultdict(list)
    prefilter_exprs = defaultdict(list)
    for domain_id, (domain, domain_type) in enumerate(zip(domains, domain_types)):
        for position, (name, expr) in enumerate(domain):
            casts = (
                f"CAST({expr if dtype == domain_type else 'NULL'} AS {dtype}) AS {value_cols[dtype]}"
                for dtype in value_cols
            )
            struct_exprs[name].append(
                f"struct({domain_id} AS domain, {position} AS place, {', '.join(casts)})"
            )
            if (name, expr) in duplicates_only and domain_type == "string":
                prefilter_exprs[name].append((domain_id, expr))

    def unpivot_table(name: str) -> DataFrame:
        df = tables[name].selectExpr(f"inline(array({', '.join(struct_exprs[name])}))")
        for domain_id, expr in prefilter_exprs[name]:
            keys_df = tables[name].selectExpr(f"{expr} AS {value_cols['string']}")
            df, _ = split_duplicate_candidates(
                df, value_cols["string"], keys_df, exempt=col("domain") != domain_id
            )
        return df

    unpivoted_dfs = map(unpivot_table, struct_exprs)
    values_df = reduce(DataFrame.union, unpivoted_dfs).where(
        " OR ".join(f"{name} IS NOT NULL" for name in value_cols.values())
    )
    counts = (
        count_if(col("place") == position).alias(f"rows_{position}")
        for position in range(max(map(len, domains)))
    )
    return values_df.groupBy("domain", *value_cols.values()).agg(*counts)


def count_failures(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> list[int]:
    """Return the failure count for each rule, computed in one Spark job."""
    domains = _group_sources_by_domain(rules)
    positions = {
        source: (domain_id, position)
        for domain_id, domain in enumerate(domains)
        for position, source in enumerate(domain)
    }

    def build_failure_expr(rule: Rule) -> str:
        (domain_id, position), (_, parent_position) = (
            positions[rule.sources[0]],
            positions[rule.sources[-1]],
        )
        failures_per_value = rule.failures.format(
            rows=f"rows_{position}", parent_rows=f"rows_{parent_position}"
        )
        return f"sum(if(domain = {domain_id}, {failures_per_value}, 0))"

    full_count_sources = {
        source
        for rule in rules
        if rule.failures != _IS_DUPLICATE
        for source in rule.sources
    }
    value_counts = count_domain_values(
        tables, domains, positions.keys() - full_count_sources
    )
    return [
        count or 0
        for count in value_counts.selectExpr(*map(build_failure_expr, rules)).first()
    ]


def run_rules(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> QualityReport:
    """Evaluate all rules, even if some fail. Only one count per rule is collected to the driver.

    If the same DataFrame is passed under multiple names, its values are counted only once.
    """
    names_by_df_id = {}
    canonical_names = {
        name: names_by_df_id.setdefault(id(df), name) for name, df in tables.items()
    }
    counts = (
        count_failures(tables, [rule.on_tables(canonical_names) for rule in rules])
        if rules
        else []
    )
    results = (
        RuleResult(rule.table, rule.column, rule.name, count)
        for rule, count in zip(rules, counts)
    )
    return QualityReport(tuple(results))
