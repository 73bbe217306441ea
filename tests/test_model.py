"""The one-split model against MLlib, and the full boosted-tree model's laws."""

from __future__ import annotations

import math

import pytest

from flightops.model import dataset
from flightops.model.encoding import category_index, fit_encoding
from flightops.sources.tables import table_from_folder
from tests.conftest import scale_dir


def split_rows(spark, scale):
    return dataset.with_split(dataset.clean_rows(table_from_folder(spark, scale_dir(scale), "training_csv")))


def test_fitted_vocabulary_equals_category_index(spark):
    rows = split_rows(spark, "odd")
    enc = fit_encoding(rows)
    a = sorted(enc.index_frame(spark).collect(), key=repr)
    b = sorted(category_index(rows).collect(), key=repr)
    assert a == b
