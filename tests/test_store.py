"""Published stars outlive their session and follow their input files."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.functions.columns import parse_comma_decimal
from starmart.plans.measures import evaluate
from starmart.sources.store import star_folder, star_for


def lives(star) -> int:
    return star.fact_enrollment.agg(F.sum("lives")).first()[0]


def test_star_is_found_again_and_follows_its_inputs(spark, data_root, tmp_path):
    source = str(tmp_path / "tables")
    shutil.copytree(f"{data_root}/sf0.001", source, copy_function=shutil.copyfile)
    os.chmod(source, 0o755)  # the tables may be read-only
    first = star_folder(spark, source)
    assert first.startswith(spark.conf.get("spark.checkpoint.dir") + "/starmart/")
    before = lives(star_for(spark, source))
    assert star_folder(spark.newSession(), source) == first

    shutil.copyfile(f"{data_root}/sf0.01/enrollment_counts.parquet", f"{source}/enrollment_counts.parquet")
    assert star_folder(spark, source) != first
    assert lives(star_for(spark, source)) > before


def test_modality_rank_under_a_modality_filter(spark, data_root):
    star = star_for(spark, f"{data_root}/sf0.001")
    ranked = evaluate(star, ["total_lives", "modality_rank"], ["modality"]).filter("total_lives > 0").collect()
    last = max(ranked, key=lambda r: r["modality_rank"])
    alone = evaluate(star, ["modality_rank", "top_modality_lives"], filters={"modality": [last["modality"]]}).first()
    assert alone["modality_rank"] == last["modality_rank"] > 5
    assert alone["top_modality_lives"] is None
    assert evaluate(star, ["modality_rank"]).first()["modality_rank"] == 1


def test_amounts_with_a_dot_fail(spark):
    rows = spark.createDataFrame([("1.234",)], "amount string")
    with pytest.raises(PySparkException):
        rows.select(parse_comma_decimal("amount")).collect()
