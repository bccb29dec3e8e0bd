"""Exact round trips of the file sinks: lineage store JSON, catalog export, check-result JSON with bad lines."""

from __future__ import annotations

import tempfile

import pytest

from comparing import data_root
from tessera.plans import lineage as lineage_jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lineage_store_reloads_unchanged(spark, folder):
    got = {r.store_table: (r.saved, r.reloaded, r.identical)
           for r in lineage_jobs.lineage_export(spark, data_root(folder)).collect()}
    assert set(got) == {"nodes", "edges", "transformations"}
    assert all(saved == back and same for saved, back, same in got.values())
