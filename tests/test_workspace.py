"""Tests for the storage location, cleanup and broadcast eligibility of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from rosterwire.workspace import (
    materialize,
    materialize_for_join,
    shared_folder,
    temporary_steps,
)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )


def test_temporary_steps_cleans_up_only_its_own_results(spark):
    existing_df = materialize(spark.range(3))
    paths_before = set(Path(shared_folder(spark)).iterdir())
    with temporary_steps():
        assert materialize(existing_df).count() == 3
        assert set(Path(shared_folder(spark)).iterdir()) > paths_before
    assert set(Path(shared_folder(spark)).iterdir()) == paths_before


def test_retained_result_persists_until_outer_scope_exits(spark):
    paths_before = set(Path(shared_folder(spark)).iterdir())
    with temporary_steps():
        with temporary_steps() as retain:
            retained_df = retain(materialize(spark.range(3)))
        assert (
            retained_df.count() == 3
            and len(set(Path(shared_folder(spark)).iterdir()) - paths_before) == 1
        )
    assert set(Path(shared_folder(spark)).iterdir()) == paths_before


@pytest.mark.parametrize(("n_chars", "hint"), [(10, "broadcast"), (4000, "merge")])
def test_join_hint_depends_on_uncompressed_size(spark, n_chars, hint):
    df = spark.range(10_000).selectExpr(f"repeat('x', {n_chars}) AS value")
    assert materialize_for_join(df)[1] == hint
