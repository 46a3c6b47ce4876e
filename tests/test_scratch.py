"""Tests for intermediate result storage and Spark session configuration."""

from pathlib import Path
from unittest import mock

import pytest

from linktally import build_session
from linktally.sinks.scratch import (
    CHECKPOINT_SETTING,
    checkpoint_dataframe,
    materialized_for_a_while,
    get_shared_folder,
)
from tests.support import get_file_mtimes, rows


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    mtimes_before = get_file_mtimes(checkpoint_dir)
    checkpointed = checkpoint_dataframe(spark.range(2))
    assert get_file_mtimes(checkpoint_dir).keys() - mtimes_before.keys()
    assert rows(checkpointed) == [(0,), (1,)]


def test_temporary_table_is_cleaned_up_on_exception(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    with pytest.raises(KeyError), materialized_for_a_while(spark.range(2)) as table:
        assert rows(table) == [(0,), (1,)]
        assert list(checkpoint_dir.glob("_draft-*"))
        raise KeyError
    assert not list(checkpoint_dir.glob("_draft-*"))


def test_cluster_requires_shared_checkpoint_directory():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_spark)


def test_defaults_do_not_override_existing_session_config(spark):
    assert build_session().conf.get("spark.sql.session.timeZone") == "Pacific/Chatham"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
