"""Cluster users and movies into segments by their ALS latent factors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from corate.operators.als import AlsSettings, fit_als
from corate.operators.profiles import KINDS
from corate.operators.segments import DEFAULT_SEGMENTS, Segments, segment_vectors
from corate.plans.parallel import run_in_parallel
from corate.plans.scratch import scratch_scope
from corate.sources.tables import save_table


def segment_tastes(
    train: DataFrame,
    output: str,
    k: int = DEFAULT_SEGMENTS,
    settings: AlsSettings = AlsSettings(),
) -> Segments:
    """Fit ALS, cluster each ``kind``, and write ``output/members`` and ``output/centres``."""
    spark = train.sparkSession
    with scratch_scope(spark):
        vectors = fit_als(train, settings).vectors

        def cluster_kind(kind: str) -> Segments:
            kind_vectors = vectors.filter(col("kind") == kind)
            members, centres = segment_vectors(
                kind_vectors, settings.rank, k, seed=settings.seed
            )
            return Segments(members, centres.select(lit(kind).alias("kind"), "*"))

        users, movies = run_in_parallel(
            spark, *(partial(cluster_kind, kind) for kind in KINDS)
        )
        return Segments(
            save_table(users.members.union(movies.members), f"{output}/members"),
            save_table(users.centres.union(movies.centres), f"{output}/centres"),
        )
