"""The model dependency graph and model selection."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from tillhouse.models.aggregates import AGGREGATES
from tillhouse.models.staging import STAGING_VIEWS
from tillhouse.sources.entities import ENTITIES


@dataclass(frozen=True)
class Model:
    name: str
    layer: str
    parents: tuple[str, ...]


# Models within a stage are independent of each other and are built concurrently.
STAGES = (
    tuple(Model(view.name, "silver", (view.entity.name,)) for view in STAGING_VIEWS),
    (
        Model("scd_customers", "snapshots", ("stg_users",)),
        Model("dim_products", "gold", ("stg_products",)),
        Model("dim_date", "gold", ("stg_orders",)),
    ),
    (Model("dim_customers", "gold", ("scd_customers",)),),
    (
        Model(
            "fct_sales",
            "gold",
            ("stg_orders", "stg_order_items", "dim_customers", "dim_products"),
        ),
    ),
    tuple(Model(aggregate.name, "gold", ("fct_sales",)) for aggregate in AGGREGATES),
)
MODELS = tuple(model for stage in STAGES for model in stage)

LAYERS = {entity.name: "bronze" for entity in ENTITIES} | {
    model.name: model.layer for model in MODELS
}


def get_downstream_models(names: Iterable[str]) -> set[str]:
    """Return the models that depend on any of the named tables, directly or transitively."""
    sources, downstream = set(names), set()
    for model in MODELS:
        if (sources | downstream).intersection(model.parents):
            downstream.add(model.name)
    return downstream


def include_missing_parents(names: Iterable[str], missing: Collection[str]) -> set[str]:
    """Return the named models plus the upstream dependencies in ``missing`` required to build them."""
    required = set(names)
    for model in reversed(MODELS):
        if model.name in required:
            required.update(parent for parent in model.parents if parent in missing)
    return required


def select_models(selectors: Iterable[str] | None) -> set[str]:
    """Resolve selectors to names. A selector is a layer, a model, or 'model+' to include downstream models."""
    if selectors is None:
        return set(LAYERS)
    selected = set()
    for selector in selectors:
        matches = {
            name
            for name, layer in LAYERS.items()
            if selector.removesuffix("+") in (name, layer)
        }
        if not matches:
            raise ValueError(f"{selector!r} is neither a layer nor a model")
        selected |= (
            matches | get_downstream_models(matches)
            if selector.endswith("+")
            else matches
        )
    return selected
