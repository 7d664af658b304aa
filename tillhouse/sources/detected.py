"""A nested schema detected from JSON, and SQL that reads VARIANT values under it."""

import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from tillhouse.functions.text import sql_literal
from tillhouse.sources.inference import NESTED_TYPES
from tillhouse.sources.json_forms import is_array_sql, is_object_sql, cast_scalar_sql

# Values are strays, and do not widen a type, while they are less than this share of a load's.
MAX_TYPE_MISMATCH_RATIO = 0.1

# The type that each narrow one widens to.
TYPE_WIDENING = {"bigint": "double", "timestamp": "string", "date": "string"}

# The key under which an array keeps the type of its elements.
ARRAY_ELEMENT_KEY = ""

type Sightings = Mapping[str, tuple[Counter[str], "Sightings"]]
"""For each key: how many values have each type's form, and the same for the keys within them."""


def _make_unique_column_name(key: str, taken: set[str]) -> str:
    """A legal column name for a JSON key, distinct from the others even when case is ignored."""
    name = re.sub(r"^(?![a-z])", "field_", re.sub(r"[^a-z0-9_]", "_", key.lower()))
    while name in taken:
        name += "_"
    return name


def _resolve_type(forms: Counter[str], established: str | None) -> str | None:
    """The established type, or else the commonest form of the commonest kind; widened if too many values need that."""
    kinds = Counter()
    for form, count in forms.items():
        kinds[TYPE_WIDENING.get(form, form)] += count
    commonest = max(
        sorted(forms),
        key=lambda form: (kinds[TYPE_WIDENING.get(form, form)], forms[form]),
        default=None,
    )
    chosen = established or commonest
    wider = TYPE_WIDENING.get(chosen, chosen)
    return (
        wider
        if kinds[wider] - forms[chosen]
        >= max(MAX_TYPE_MISMATCH_RATIO * kinds[wider], 1)
        else chosen
    )


@dataclass(frozen=True)
class Detected:
    """Where a JSON value is stored. Its type is None until it has had a value."""

    name: str = ""
    type: str | None = None
    members: dict[str, "Detected"] = field(default_factory=dict)

    @classmethod
    def from_json(cls, stored: Mapping[str, Any]) -> "Detected":
        return cls(
            stored["name"],
            stored["type"],
            {key: cls.from_json(m) for key, m in stored["members"].items()},
        )

    def evolved(
        self,
        forms: Counter[str],
        within: Sightings,
        reserved: frozenset[str] = frozenset(),
    ) -> "Detected":
        """This with new members added, after a load. An established type only ever changes to its wider one."""
        chosen = _resolve_type(forms, self.type)
        if chosen not in NESTED_TYPES:
            return replace(self, type=chosen)

        members = dict(self.members)
        if chosen == "array":
            within = {ARRAY_ELEMENT_KEY: within.get(ARRAY_ELEMENT_KEY, (Counter(), {}))}
        taken = {*reserved, *(member.name for member in members.values())}
        for key in sorted(within):
            members[key] = (
                members.get(key) or Detected(_make_unique_column_name(key, taken))
            ).evolved(*within[key])
            taken.add(members[key].name)
        return Detected(self.name, chosen, members)

    @property
    def paths(self) -> set[tuple[str, ...]]:
        return {
            (key, *rest)
            for key, member in self.members.items()
            for rest in {(), *member.paths}
        }

    @property
    def stored_type(self) -> str:
        """Parquet has no empty struct, so an object that has had no keys yet stays a VARIANT."""
        if self.type == "array":
            return f"array<{self.members[ARRAY_ELEMENT_KEY].stored_type}>"
        if self.type == "struct":
            fields = ",".join(
                f"`{member.name}`:{member.stored_type}"
                for member in self.members.values()
            )
            return f"struct<{fields}>" if fields else "variant"
        return self.type or "string"

    def value_sql(self, value: str, depth: int = 0) -> str:
        """A VARIANT as the stored type."""
        inner = f"inner{depth}"
        if self.type == "array":
            return f"transform({_array_elements_sql(value)}, {inner} -> {self.members[ARRAY_ELEMENT_KEY].value_sql(inner, depth + 1)})"
        if self.type == "struct" and self.members:
            fields = (
                f"'{m.name}', {m.value_sql(member, depth + 1)}"
                for member, m in self.members_in(inner).items()
            )
            return _bind_members_sql(
                value,
                inner,
                f"if({inner} IS NULL, NULL, named_struct({', '.join(fields)}))",
            )
        if self.type == "struct":
            return f"if({is_object_sql(value)}, {value}, NULL)"
        return cast_scalar_sql(value, self.type or "string")

    def holds_sql(self, value: str, wholly: bool = False, depth: int = 0) -> str:
        """Whether no part of a VARIANT conflicts with its type and, if ``wholly``, none lacks one either."""
        inner = f"inner{depth}"
        if self.type == "array":
            each = self.members[ARRAY_ELEMENT_KEY].holds_sql(inner, wholly, depth + 1)
            fits = f"{is_array_sql(value)} AND forall({_array_elements_sql(value)}, {inner} -> {each})"
        elif self.type == "struct":
            tests = [
                m.holds_sql(member, wholly, depth + 1)
                for member, m in self.members_in(inner).items()
            ]
            if wholly:
                tests.append(
                    f"size(array_except(map_keys({inner}), {self.keys_sql})) = 0"
                )
            fits = _bind_members_sql(
                value, inner, f"{inner} IS NOT NULL AND {all_of_sql(tests)}"
            )
        else:
            fits = (
                f"{cast_scalar_sql(value, self.type)} IS NOT NULL"
                if self.type
                else str(not wholly)
            )
        return f"({value} IS NULL OR is_variant_null({value}) OR {fits})"

    def widening_sql(
        self, stored: str, earlier: "Detected | None", depth: int = 0
    ) -> str:
        """A value that was stored under an earlier state of the schema, as this type. Times become UTC ISO text."""
        inner = f"inner{depth}"
        if earlier is None or earlier.type is None:
            return f"CAST(NULL AS {self.stored_type})"
        if earlier.stored_type == "variant":
            return self.value_sql(stored, depth)
        if self.type == "array":
            each = self.members[ARRAY_ELEMENT_KEY].widening_sql(
                inner, earlier.members[ARRAY_ELEMENT_KEY], depth + 1
            )
            return f"transform({stored}, {inner} -> {each})"
        if self.type == "struct":
            fields = (
                f"'{m.name}', {m.widening_sql(f'{stored}.`{m.name}`', earlier.members.get(key), depth)}"
                for key, m in self.members.items()
            )
            return f"if({stored} IS NULL, NULL, named_struct({', '.join(fields)}))"
        if (earlier.type, self.type) == ("timestamp", "string"):
            in_utc = f"timestampadd(MICROSECOND, unix_micros({stored}), TIMESTAMP_NTZ '1970-01-01')"
            return f"replace(CAST({in_utc} AS string), ' ', 'T') || 'Z'"
        return f"CAST({stored} AS {self.stored_type})"

    def members_in(self, members: str) -> dict[str, "Detected"]:
        """Each member, by the SQL for its value in a map of VARIANTs."""
        return {
            f"{members}[{sql_literal(key)}]": member
            for key, member in self.members.items()
        }

    @property
    def keys_sql(self) -> str:
        return (
            f"CAST(array({', '.join(map(sql_literal, self.members))}) AS array<string>)"
        )


def all_of_sql(tests: list[str]) -> str:
    """Flat however many the tests are, where a chain of ANDs would overflow the planner's stack."""
    return f"array_min(array({', '.join(['true', *tests])}))"


def _array_elements_sql(value: str) -> str:
    return f"try_cast({value} AS array<variant>)"


def _bind_members_sql(value: str, name: str, body: str) -> str:
    """``body``, in which ``name`` stands for the members of a VARIANT, or null if it is no object."""
    return f"transform(array(try_cast({value} AS map<string, variant>)), {name} -> {body})[0]"
