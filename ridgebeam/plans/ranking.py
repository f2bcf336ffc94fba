"""Jobs that rank contractors by predicted ADU construction speed."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ridgebeam.config import (
    DEFAULT_FOREST,
    DEFAULT_RULES,
    DEFAULT_SEED,
    ForestSettings,
    Rules,
)
from ridgebeam.contractors import cohorts, features, measures
from ridgebeam.model import forests
from ridgebeam.model.forests import PREDICTION
from ridgebeam.operators.overlap import run_concurrently
from ridgebeam.plans import loads
from ridgebeam.plans.feature_store import FeatureStore
from ridgebeam.plans.inputs import Inputs
from ridgebeam.plans.pages import crawl_delivery
from ridgebeam.plans.validation import input_validation_report
from ridgebeam.sources.folders import OutputFolder, materialize
from ridgebeam.sources.schemas import LICENSE_REGISTRY, PROFILES, require_columns

_LOAD_JOBS = (
    loads.load_permits_csv,
    loads.load_inspection_files,
    loads.load_description_shards,
    loads.load_profile_shards,
    loads.load_license_registry,
)
_COMPARISON_COLUMNS = {
    "adu_count": "adu_proj_count",
    "non_adu_count": "non_adu_proj_count",
    "score": features.LABEL,
    "pace": "w_avg_time_per_insp",
    "prediction": PREDICTION,
    "rank": "rank",
}


def rank_contractors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    rules: Rules = DEFAULT_RULES,
    forest: ForestSettings = DEFAULT_FOREST,
    model_dir: str | None = None,
    profiles_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline: train on ADU builders and rank contractors with little or no ADU history.

    Writes ``ranked_contractors.csv`` in rank order, ``training_cohort.csv`` with the contractors
    used for training, and ``builder_permit_detail.csv`` with the projects used to compute their
    labels. Also saves a typed copy of the ranking as ``ranked_contractors.parquet``.

    If ``model_dir`` is set, uses that saved model and skips training. If ``profiles_dir`` is set,
    reads profiles from the table that ``merge_crawled_profiles`` maintains there.
    """
    inputs = Inputs(spark, input_dir, rules)
    output = OutputFolder(spark, output_dir)
    saved_model = forests.load(spark, model_dir) if model_dir else None
    profiles = inputs.read_profiles(profiles_dir)
    registry = inputs.read(LICENSE_REGISTRY)
    facts = materialize(inputs.facts)
    nullable_features = materialize(
        features.build_nullable_features(facts, profiles, rules)
    )
    contractors = features.fill_missing_features(nullable_features)
    training_cohort = contractors.where(cohorts.in_training(rules))
    # Training is a sequence of short stages, so write the two side outputs concurrently to use the idle time.
    steps = [
        lambda: saved_model
        or forests.train(
            training_cohort, cohorts.get_input_columns(rules), forest, seed
        ),
        lambda: output.save_csv(
            "builder_permit_detail",
            features.build_adu_detail(nullable_features, facts, rules),
        ),
        lambda: output.save_csv(
            "training_cohort", cohorts.join_registry(training_cohort, registry)
        ),
    ]
    model, *_ = run_concurrently(spark, steps)
    return _publish(
        forests.rank(model, contractors.where(cohorts.in_scoring(rules))),
        registry,
        output,
    )


def rank_with_chosen_model(
    spark: SparkSession,
    model_dir: str,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rank contractors with the model saved by ``forest_grid_search``, without retraining.

    Appends the selected configuration and its mean average precision to every row. The ranking is empty if
    the search had too few contractors to select one. Writes ``ranked_contractors.csv`` and ``.parquet``.
    """
    model = forests.load(spark, model_dir)
    config_df = forests.load_selected_config(spark, model_dir)
    inputs = Inputs(spark, input_dir, rules)
    config_row = config_df.first()
    registry = inputs.read(LICENSE_REGISTRY)
    features_df = features.build_features(inputs.facts, inputs.read(PROFILES), rules)
    require_columns(
        features_df.columns, forests.get_input_names(model), "The feature table"
    )
    cohort = materialize(
        features_df.where(cohorts.in_scoring(rules) & lit(config_row is not None))
    )
    config_cols = (
        lit(config_row and config_row[name]).cast(dtype).alias(name)
        for name, dtype in config_df.dtypes
    )
    return _publish(
        forests.rank(model, cohort),
        registry,
        OutputFolder(spark, output_dir),
        *config_cols,
    )


def rerank_after_crawl(
    spark: SparkSession,
    export_dir: str,
    pages_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    rules: Rules = DEFAULT_RULES,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Rank contractors from CSV exports, rerank after ingesting crawled permit pages, and compare the results.

    Loads ``export_dir`` into the ``tables`` folder, then appends the data extracted from ``pages_dir``.
    Writes ``input_validation_report.parquet``, the initial ranking in the ``before`` folder, the
    ``refresh_contractor_features`` tables and the new ``ranked_contractors.csv``. Every run is a full
    rebuild from the exports, so an interrupted run is safe to retry.
    """
    output = OutputFolder(spark, output_dir)
    tables_dir = output.path("tables")
    store = FeatureStore(output, rules)
    run_concurrently(
        spark, [partial(load, spark, export_dir, tables_dir) for load in _LOAD_JOBS]
    )
    inputs = Inputs(spark, tables_dir, rules)

    def train_and_rank(
        features_df: DataFrame, suffix: str, folder: OutputFolder
    ) -> DataFrame:
        model = forests.train(
            features_df.where(cohorts.in_training(rules)),
            cohorts.get_input_columns(rules),
            forest,
            seed,
        )
        ranked = forests.rank(model, features_df.where(cohorts.in_scoring(rules)))
        _publish(ranked, inputs.read(LICENSE_REGISTRY), folder)
        joined = features_df.join(
            ranked.select("license_no", PREDICTION, "rank"), "license_no", "left"
        )
        return joined.select(
            "license_no",
            *(
                col(old).alias(f"{new}_{suffix}")
                for new, old in _COMPARISON_COLUMNS.items()
            ),
        )

    def initialize_store() -> None:
        store.start_summary(inputs)
        store.start(inputs)

    def ingest_and_rerank() -> DataFrame:
        crawl_delivery(spark, tables_dir, output.root, pages_dir=pages_dir, append=True)
        store.add_new_shards(Inputs(spark, tables_dir, rules))
        return train_and_rank(materialize(store.features.read()), "after", output)

    run_concurrently(
        spark,
        [
            partial(input_validation_report, spark, tables_dir, output.root),
            initialize_store,
        ],
    )
    rank_before = partial(
        train_and_rank,
        store.features.read(),
        "before",
        OutputFolder(spark, output.path("before")),
    )
    before, after = run_concurrently(spark, [rank_before, ingest_and_rerank])
    comparison_cols = (
        f"{name}_{suffix}"
        for name in _COMPARISON_COLUMNS
        for suffix in ("before", "after")
    )
    return before.join(after, "license_no", "full").select(
        "license_no", *comparison_cols
    )


def fit_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    rules: Rules = DEFAULT_RULES,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Fit and save a model without evaluating it, and return predictions for the training and scoring cohorts.

    Writes ``model``, ``model_inputs.parquet`` and ``predictions_at_training.parquet``.
    """
    output = OutputFolder(spark, output_dir)
    features_df = output.save_table(
        "model_inputs",
        cohorts.build_model_inputs(Inputs(spark, input_dir, rules).facts, rules),
    )
    model = forests.train(
        features_df.where("in_training"), cohorts.get_input_columns(rules), forest, seed
    )
    scored = forests.predict(model, features_df).select(
        "license_no", "in_training", "in_scoring", PREDICTION
    )
    predictions = output.save_table("predictions_at_training", scored)
    forests.save(model, output.path("model"))
    return predictions


def score_contractors(
    spark: SparkSession,
    model_dir: str,
    features_path: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Score a Parquet table of contractor features with a saved model.

    Requires ``license_no`` and the model's feature columns, in any order. Writes ``predictions.parquet``.
    """
    model = forests.load(spark, model_dir)
    features_df = spark.read.parquet(str(features_path))
    required_cols = ["license_no", *forests.get_input_names(model)]
    require_columns(features_df.columns, required_cols, str(features_path))
    predictions = forests.predict(model, features_df.select(*required_cols)).select(
        "license_no", PREDICTION
    )
    return OutputFolder(spark, output_dir).save_table("predictions", predictions)


def ranking_backtest(
    spark: SparkSession,
    input_dir: str,
    cutoff: date = date(2020, 7, 1),
    seed: int = DEFAULT_SEED,
    rules: Rules = DEFAULT_RULES,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Rank contractors using projects completed before ``cutoff`` and join their subsequent ADU outcomes."""
    facts = materialize(Inputs(spark, input_dir, rules).facts)
    is_before_cutoff = col("status_date") < lit(cutoff)
    features_df = materialize(
        cohorts.build_model_inputs(facts.where(is_before_cutoff), rules)
    )
    model = forests.train(
        features_df.where("in_training"), cohorts.get_input_columns(rules), forest, seed
    )
    ranked = forests.rank(model, features_df.where("in_scoring")).select(
        "license_no", "rank", PREDICTION
    )
    later_scores = measures.compute_adu_scores(facts.where(~is_before_cutoff), rules)
    outcomes = later_scores.toDF("license_no", "later_adu_count", "later_adu_score")
    return ranked.join(outcomes, "license_no", "left").fillna(0, ["later_adu_count"])


def _publish(
    ranked: DataFrame, registry: DataFrame, output: OutputFolder, *extra_cols: Column
) -> DataFrame:
    ranking = output.save_table(
        "ranked_contractors",
        cohorts.join_registry(ranked, registry).select("*", *extra_cols),
    )
    # The secondary sort key limits skew by letting a heavily duplicated license span multiple partitions.
    sorted_ranking = ranking.orderBy("rank", "_metadata.row_index")
    output.save_csv("ranked_contractors", sorted_ranking)
    return sorted_ranking
