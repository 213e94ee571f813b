"""Model registry: specification keys, lookups, best-model folding and prediction storage."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPEC_FIELDS = ["foresight", "hindsight", "buy_threshold", "sell_threshold", "hindsight_interval"]


@dataclass(frozen=True)
class ModelSpec:
    """What identifies a model: horizons, thresholds, interval and symbol lists."""

    foresight: int = 48
    hindsight: int = 1200
    buy_threshold: float = 0.02
    sell_threshold: float | None = None
    hindsight_interval: str = "30T"
    targets: tuple[str, ...] = ("ZYXT",)
    inputs: tuple[str, ...] = field(default=("NQZI", "VLTZ", "ZYXT"))


def spec_struct(df_cols: dict[str, Column] | None = None) -> Column:
    """The specification as a struct; symbol lists sorted so order does not matter."""
    c = df_cols or {}

    def get(name: str) -> Column:
        return c.get(name, F.col(name))

    return F.struct(
        get("foresight").cast("int").alias("foresight"),
        get("hindsight").cast("int").alias("hindsight"),
        get("buy_threshold").cast("double").alias("buy_threshold"),
        get("sell_threshold").cast("double").alias("sell_threshold"),
        get("hindsight_interval").cast("string").alias("hindsight_interval"),
        F.array_sort(get("targets")).alias("targets"),
        F.array_sort(get("inputs")).alias("inputs"),
    )


def spec_key_col(spec: Column) -> Column:
    """A stable text key: SHA-256 of the specification's JSON.

    Null fields are written explicitly, so a null sell threshold differs
    from every number.
    """
    return F.sha2(F.to_json(spec, {"ignoreNullFields": "false"}), 256)


def spec_literal(spec: ModelSpec) -> Column:
    return spec_struct({
        "foresight": F.lit(spec.foresight),
        "hindsight": F.lit(spec.hindsight),
        "buy_threshold": F.lit(spec.buy_threshold),
        "sell_threshold": F.lit(spec.sell_threshold).cast("double"),
        "hindsight_interval": F.lit(spec.hindsight_interval),
        "targets": F.array(*[F.lit(s) for s in spec.targets]),
        "inputs": F.array(*[F.lit(s) for s in spec.inputs]),
    })


def spec_keys(registry: DataFrame) -> DataFrame:
    return registry.select("model_id", spec_key_col(spec_struct()).alias("spec_key"))


def lookup_model(registry: DataFrame, spec: ModelSpec) -> DataFrame:
    """The lowest ``model_id`` whose specification equals ``spec``; no row if none does."""
    wanted = spec_key_col(spec_literal(spec))
    match = registry.where(spec_key_col(spec_struct()) == wanted)
    return match.orderBy("model_id").limit(1).select("model_id", "model_path")


def find_model(registry: DataFrame, spec: ModelSpec) -> tuple[int, str]:
    """(model_id, model_path) of the matching model, or a clear error when none matches."""
    rows = lookup_model(registry, spec).collect()
    if not rows:
        raise LookupError(f"no registered model matches {spec}")
    return rows[0]["model_id"], rows[0]["model_path"]


def register_best_model(registry: DataFrame) -> DataFrame:
    """One entry per specification; a registration replaces the holder only with strictly higher accuracy.

    Replacements only ever go to a strictly higher accuracy, so the final
    holder is the earliest registration among those with the highest
    accuracy, and the specification keeps the ID of its first registration.
    """
    keyed = registry.withColumn("_key", spec_key_col(spec_struct()))
    by_time = Window.partitionBy("_key").orderBy("registered_at", "model_id")
    by_best = Window.partitionBy("_key").orderBy(F.desc("validation_accuracy"), "registered_at", "model_id")
    ranked = keyed.select(
        "*",
        F.first("model_id").over(by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("spec_id"),
        F.row_number().over(by_best).alias("_best"),
        F.count(F.lit(1)).over(Window.partitionBy("_key")).alias("registrations"),
    )
    return ranked.where(F.col("_best") == 1).select(
        "spec_id", "model_id", "validation_accuracy", "model_path", "registrations"
    )


def keyed_predictions(predictions: DataFrame, registry: DataFrame) -> DataFrame:
    """Prediction log rows with their model's specification key (null when unregistered)."""
    keys = F.broadcast(spec_keys(registry))
    return predictions.dropDuplicates(["pred_id"]).join(keys, "model_id", "left").select(
        "spec_key", "pred_id", "model_id", "ts", "scores", "logged_at"
    )


def write_prediction_store(keyed: DataFrame, path: str) -> None:
    """Store predictions partitioned by specification key."""
    keyed.repartition("spec_key").write.mode("overwrite").partitionBy("spec_key").parquet(path)
