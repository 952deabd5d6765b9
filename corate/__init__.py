"""Movie similarity and collaborative filtering on Spark.

The top-level API covers the typical workflow from CSV files to evaluated predictions. The
subpackages contain the lower-level operators, batch jobs and streaming jobs.
"""

from corate.operators.als import AlsSettings, FactorModel, fit_als, predict_als
from corate.operators.baselines import split_cold_items
from corate.operators.cleaning import distinct_pairs, highest_ratings, latest_ratings
from corate.operators.holdout import (
    Holdout,
    attach_truth,
    draw_holdout,
    hold_out_tail,
    split_holdout,
)
from corate.operators.metrics import error_report
from corate.operators.pearson import pearson_weights
from corate.operators.predictors import (
    predict_item_cf,
    predict_item_cf_lsh,
    predict_user_cf,
)
from corate.plans.scratch import materialize
from corate.session import build_session

__all__ = [
    "AlsSettings",
    "FactorModel",
    "Holdout",
    "attach_truth",
    "build_session",
    "distinct_pairs",
    "draw_holdout",
    "error_report",
    "fit_als",
    "hold_out_tail",
    "highest_ratings",
    "latest_ratings",
    "materialize",
    "pearson_weights",
    "predict_als",
    "predict_item_cf",
    "predict_item_cf_lsh",
    "predict_user_cf",
    "split_cold_items",
    "split_holdout",
]
