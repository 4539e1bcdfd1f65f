"""Tests for physical plan properties and runtime settings that affect cluster execution."""

import re
from types import SimpleNamespace

import pytest

from locuslake.datasets.variants import dbnsfp_consensus, intervar
from locuslake.operators.intervals import merge_intervals
from locuslake.plans import key_checks, predictors, regulatory, stored_checks
from locuslake.plans.loading import read_release
from locuslake.runtime import workspace
from locuslake.runtime.session import METHOD_LIMIT_SETTING, limit_codegen_method_size
from locuslake.sources import views
from tests.helpers import executed_plan


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("dataset", [dbnsfp_consensus, intervar])
def test_load_plan_has_no_python_udf_or_shuffle(spark, folder, dataset):
    plan = executed_plan(read_release(spark, folder, dataset()))
    assert not re.search("Python|Arrow|Exchange", plan)


def test_field_filter_does_not_duplicate_split_expression(spark, folder):
    assert executed_plan(read_release(spark, folder, intervar())).count("split(") == 1


@pytest.mark.parametrize(
    "job", [predictors.predictor_agreement, predictors.predictor_accuracy]
)
def test_vote_expressions_are_not_duplicated_in_filters(spark, folder, job):
    plan_lines = executed_plan(job(spark, folder)).splitlines()
    assert sum("Recessive" in line for line in plan_lines) == 1


@pytest.mark.parametrize(
    "job", [regulatory.variant_chromatin_states, regulatory.nearest_gene]
)
def test_interval_joins_are_equi_joins_on_bins(spark, folder, job):
    plan = executed_plan(job(spark, folder))
    assert re.search(r"Join \[chromosome#\d+, level#\d+, bin_no", plan)
    assert not re.search("Cartesian|NestedLoop", plan)


def test_merge_intervals_scans_and_shuffles_input_once(spark, folder):
    regions_df = merge_intervals(views.read_open_chromatin(spark, folder))
    regions_df.collect()
    final_plan = executed_plan(regions_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


def test_merge_intervals_does_not_shuffle_after_join(spark, folder):
    plan = executed_plan(merge_intervals(views.read_open_chromatin(spark, folder)))
    post_join_plan, join, _ = plan.partition("Join")
    assert join and "Exchange" not in post_join_plan


def test_merge_intervals_partially_aggregates_before_first_shuffle(spark, folder):
    plan = executed_plan(merge_intervals(views.read_open_chromatin(spark, folder)))
    assert "partial_max(end" in plan.rpartition("Exchange")[2]


def test_top_variants_applies_group_limit_before_shuffle_and_prunes_columns(
    spark, folder
):
    plan = executed_plan(predictors.top_variants_per_gene(spark, folder))
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert "sift_pred" not in plan


def test_preview_avoids_global_sort_and_pushes_down_filter(spark, folder):
    plan = executed_plan(stored_checks.preview_frequencies(spark, folder))
    assert "TakeOrderedAndProject" in plan and "EqualTo(cohort,gnomad)" in plan


def test_provider_overlap_uses_hash_aggregate(spark, folder):
    plan = executed_plan(key_checks.provider_overlap(spark, folder))
    assert not re.search("ObjectHashAggregate|SortAggregate", plan)


def test_materialize_writes_to_configured_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(workspace.SHARED_FOLDER_SETTING, str(tmp_path))
    files = workspace.materialize(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_codegen_method_limit_is_unset_on_exit_and_respects_user_config(spark):
    session = spark.newSession()
    session.conf.unset(METHOD_LIMIT_SETTING)
    with limit_codegen_method_size(session):
        with limit_codegen_method_size(session):
            pass
        assert session.conf.get(METHOD_LIMIT_SETTING) == "8000"
    assert session.conf.get(METHOD_LIMIT_SETTING, None) is None

    session.conf.set(METHOD_LIMIT_SETTING, "123")
    with limit_codegen_method_size(session):
        assert session.conf.get(METHOD_LIMIT_SETTING) == "123"
