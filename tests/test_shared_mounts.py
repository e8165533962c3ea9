"""Jobs that write on a cluster whose machines share a mounted folder."""

import pytest

from tillroll import locations


def test_refuses_a_folder_that_the_executors_do_not_share(spark, monkeypatch):
    monkeypatch.setattr(locations, "_machine_local", lambda spark, path: True)
    monkeypatch.setattr(locations, "_shared", lambda spark, folder: False)
    with pytest.raises(locations.SharedStorageRequired):
        locations.output_root(spark)
