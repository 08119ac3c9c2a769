"""Content-based prediction of movie effects from catalogue metadata alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.text import release_year, single_genres
from halfstar.operators.lookup import KeyedTable, lookup
from halfstar.operators.staging import IterationStager, stage

N_FOLDS = 5

# The feature group and lambda for each step. Genres ("names") overlap, so they need several passes.
_FIT_STEPS = (
    ("anything", 0.0),
    ("names", 8.0),
    ("decade", 4.0),
    ("names", 8.0),
    ("names", 8.0),
    ("words", 8.0),
)


def cross_predict_effects(movies_df: DataFrame) -> DataFrame:
    """Add out-of-fold ``predicted_effect`` given ``title``, ``genres`` and a nullable ``effect``.

    The model sums regularised effects of every genre, release decade and title word, however rare.
    Each step fits one feature group to the residuals of the earlier steps. Movies are assigned to
    folds by a hash of their id, and each fold is predicted from the others. All folds are fitted
    in the same passes over the data.
    """
    movies_df = stage(movies_df)
    stager = IterationStager()
    state_df = movies_df.select(
        "movie_id",
        "effect",
        F.pmod(F.xxhash64("movie_id"), F.lit(N_FOLDS)).cast("int").alias("fold"),
        F.array_repeat(F.lit(0.0), N_FOLDS).alias("predicted"),
        *(
            features.alias(group)
            for group, features in _extract_movie_features().items()
        ),
    )
    for step, (group, lam) in enumerate(_FIT_STEPS, start=1):
        with stager.next():
            state_df = stage(
                _add_feature_effects(
                    state_df, group, lam, {g for g, _ in _FIT_STEPS[step:]}
                )
            )
    out_of_fold_df = state_df.selectExpr(
        "movie_id", "predicted[fold] AS predicted_effect"
    )
    return movies_df.join(out_of_fold_df, "movie_id")


def _add_feature_effects(
    state_df: DataFrame, group: str, lam: float, remaining_groups: set[str]
) -> DataFrame:
    """Fit one feature group and add each movie's mean feature effect to ``predicted``, per fold."""

    def build_fold_array(template: str) -> Column:
        return F.array(*(F.expr(template.format(fold=fold)) for fold in range(N_FOLDS)))

    exploded_df = state_df.selectExpr(
        "*",
        f"explode_outer({group}) AS trait",
        f"try_divide(1, size({group})) AS share",
    )
    weight = "IF(fold = {fold}, 0D, share)"
    effect = f"try_divide(sum({weight} * (effect - predicted[{{fold}}])), sum({weight}) + {lam}D)"
    effects_df = (
        exploded_df.where("effect IS NOT NULL")
        .groupBy("trait")
        .agg(build_fold_array(effect).alias("b"))
    )
    predicted = build_fold_array(
        "max(predicted[{fold}]) + coalesce(sum(share * b[{fold}]), 0D)"
    )
    return (
        lookup(exploded_df, KeyedTable.compute(effects_df, ["trait"]))
        .groupBy("movie_id", "effect", "fold", *sorted(remaining_groups))
        .agg(predicted.alias("predicted"))
    )


def _extract_movie_features() -> dict[str, Column]:
    """Return an array of distinct features per group. An unknown decade is its own category."""
    title, genres = (F.coalesce(name, F.lit("")) for name in ("title", "genres"))
    return {
        "anything": F.array(F.lit(0)),
        "names": single_genres(genres),
        "decade": F.array(F.floor(release_year(title) / 10)),
        "words": F.array_distinct(
            F.regexp_extract_all(F.lower(title), F.lit(r"(\p{L}+)"))
        ),
    }
