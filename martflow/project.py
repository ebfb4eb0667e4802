"""The shop project's 13 models and 25 data quality checks, with build and metadata helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from martflow.operators import marts, public, staging
from martflow.operators.checks import NOT_NULL, UNIQUE, Check
from martflow.operators.joins import union_all
from martflow.session import run_concurrently
from martflow.sources.schemas import RAW_TABLES
from martflow.sources.warehouse import Warehouse

PROJECT_NAME = "shop"
STAGING = "staging"
MARTS = "marts"
PUBLIC = "public"

# Monetary columns summed as a control total in build summaries, for models that have one.
MONEY_COLUMNS = ("amount", "lifetime_value", "gross_revenue", "total_amount")


@dataclass(frozen=True)
class Model:
    """A named transformation of raw tables or other models. Marts are tables; the rest are views.

    ``select_list`` holds a view's SQL expressions, used to define it in a persistent catalog.
    """

    name: str
    layer: str
    reads: tuple[str, ...]
    transform: Callable[..., DataFrame]
    select_list: tuple[str, ...] = ()
    group_by: str | None = None

    @property
    def materialized(self) -> str:
        """The materialization type, either ``table`` or ``view``."""
        return "table" if self.layer == MARTS else "view"


def _define_view(layer, transform, parent, select_list, group_by=None) -> Model:
    return Model(transform.__name__, layer, (parent,), transform, select_list, group_by)


MODELS = {
    model.name: model
    for model in (
        _define_view(
            STAGING, staging.stg_customers, "raw_customers", staging.CUSTOMER_COLUMNS
        ),
        _define_view(STAGING, staging.stg_orders, "raw_orders", staging.ORDER_COLUMNS),
        _define_view(
            STAGING, staging.stg_payments, "raw_payments", staging.PAYMENT_COLUMNS
        ),
        Model("orders", MARTS, ("stg_orders", "stg_payments"), marts.orders_mart),
        Model("customers", MARTS, ("stg_customers", "orders"), marts.customers_mart),
        Model("daily_revenue", MARTS, ("orders",), marts.daily_revenue),
        Model("order_status_summary", MARTS, ("orders",), marts.order_status_summary),
        _define_view(PUBLIC, public.public_orders, "orders", public.ORDER_COLUMNS),
        _define_view(
            PUBLIC, public.public_customers, "customers", public.CUSTOMER_COLUMNS
        ),
        _define_view(
            PUBLIC, public.public_daily_revenue, "daily_revenue", public.DAILY_COLUMNS
        ),
        _define_view(
            PUBLIC,
            public.public_order_status_summary,
            "order_status_summary",
            public.STATUS_COLUMNS,
        ),
        _define_view(
            PUBLIC,
            public.public_customer_tiers,
            "public_customers",
            public.tier_columns(),
        ),
        _define_view(
            PUBLIC,
            public.public_customer_rollup,
            "public_customer_tiers",
            public.ROLLUP_COLUMNS,
            group_by="customer_tier",
        ),
    )
}

# Primary keys must be unique and non-null; foreign keys only need to be non-null.
_KEYS = {
    "stg_customers": "customer_id",
    "stg_orders": "order_id",
    "stg_payments": "payment_id",
    "orders": "order_id",
    "customers": "customer_id",
    "daily_revenue": "order_date",
    "order_status_summary": "status",
    "public_orders": "order_id",
    "public_customers": "customer_id",
    "public_daily_revenue": "order_date",
    "public_order_status_summary": "status",
}
_FOREIGN_KEYS = {
    "stg_orders": "customer_id",
    "stg_payments": "order_id",
    "orders": "customer_id",
}
CHECKS = (
    *(
        Check(model, key, kind)
        for model, key in _KEYS.items()
        for kind in (UNIQUE, NOT_NULL)
    ),
    *(Check(model, key, NOT_NULL) for model, key in _FOREIGN_KEYS.items()),
)


class Build:
    """Builds the models into a warehouse from the raw tables returned by ``read_raw``.

    With ``rebuild=False``, existing mart tables are reused and only the views are registered,
    which lets a new session attach to a previous build.
    """

    def __init__(
        self,
        read_raw: Callable[[str], DataFrame],
        warehouse: Warehouse,
        rebuild: bool = True,
    ):
        self._read_raw = read_raw
        self._warehouse = warehouse
        self._rebuild = rebuild
        self._published: dict[str, DataFrame] = {}

    def model(self, name: str) -> DataFrame:
        """Publish a model and its upstream dependencies, once each, and return its DataFrame."""
        if name not in self._published:
            self._published[name] = self._publish(MODELS[name])
        return self._published[name]

    def all_models(self) -> dict[str, DataFrame]:
        """Publish all models, building the marts that depend on ``orders`` concurrently."""
        self.model("orders")
        steps = [
            partial(self.model, m.name) for m in MODELS.values() if m.layer == MARTS
        ]
        run_concurrently(self._warehouse.spark, *steps)
        return {name: self.model(name) for name in MODELS}

    def _publish(self, model: Model) -> DataFrame:
        if model.materialized == "view":
            return publish_view(self._compute(model), model.name)
        table = self._warehouse.table(model.name)
        return table.replace(self._compute(model)) if self._rebuild else table.read()

    def _compute(self, model: Model) -> DataFrame:
        inputs = (
            self.model(n) if n in MODELS else self._read_raw(n) for n in model.reads
        )
        return model.transform(*inputs)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def summarize(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's layer, materialization, row and column counts, and monetary total."""

    def summarize_model(name: str, df: DataFrame) -> DataFrame:
        money_column = next(
            (column for column in df.columns if column in MONEY_COLUMNS), "NULL"
        )
        return df.selectExpr(
            f"'{name}' AS model",
            f"'{MODELS[name].layer}' AS layer",
            f"'{MODELS[name].materialized}' AS materialized",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            f"CAST(sum({money_column}) AS DOUBLE) AS money_total",
        )

    return union_all(summarize_model(name, df) for name, df in models.items())


def node_id(name: str, project: str = PROJECT_NAME) -> str:
    """Return the node ID that identifies a model or raw table across projects."""
    return (
        f"model.{project}.{name}" if name in MODELS else f"source.{project}.raw.{name}"
    )


def manifest(project: str = PROJECT_NAME) -> dict:
    """Build a manifest of sources, models and checks for other projects to merge with their own."""
    sources = {
        node_id(n, project): {"resource_type": "source", "name": n} for n in RAW_TABLES
    }
    models = {
        node_id(model.name, project): {
            "resource_type": "model",
            "name": model.name,
            "original_file_path": f"models/{model.layer}/{model.name}.sql",
            "access": (
                "public"
                if model.layer == PUBLIC and model.name in _KEYS
                else "protected"
            ),
            "materialized": model.materialized,
            "depends_on": {
                "nodes": [node_id(parent, project) for parent in model.reads]
            },
        }
        for model in MODELS.values()
    }
    tests = {
        f"test.{project}.{kind}_{model}_{column}": {
            "resource_type": "test",
            "name": f"{kind}_{model}_{column}",
            "attached_node": node_id(model, project),
            "column_name": column,
            "test_metadata": {"name": kind},
        }
        for model, column, kind in CHECKS
    }
    return {
        "metadata": {"project_name": project},
        "nodes": {**sources, **models, **tests},
    }


def catalog(models: Mapping[str, DataFrame], project: str = PROJECT_NAME) -> dict:
    """Build a catalog of column names and data types for the given models and raw tables."""
    nodes = {
        node_id(name, project): {
            "columns": {
                column: {"type": dtype.upper(), "index": index}
                for index, (column, dtype) in enumerate(df.dtypes, start=1)
            }
        }
        for name, df in models.items()
    }
    return {"metadata": {"project_name": project}, "nodes": nodes}
