import pytest

from pmqc.plans import extraction as ex
from tests.oracle import assert_same

CASES = [
    (ex.species_catalog, ex.SPECIES_CATALOG_SQL, ["parameterid"]),
    (ex.valid_observations, ex.VALID_OBSERVATIONS_SQL, None),
    (ex.instrument_max, ex.INSTRUMENT_MAX_SQL, ["stationcode", "time", "parameterid"]),
    (ex.carbon_method_station_scope, ex.CARBON_METHOD_STATION_SCOPE_SQL, ["stationcode", "time"]),
    (ex.carbon_method_hour_scope, ex.CARBON_METHOD_HOUR_SCOPE_SQL, ["stationcode", "time"]),
    (ex.station_hour_series, ex.STATION_HOUR_SERIES_SQL, ["stationcode", "time"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir, key=key)


def test_readings_are_shuffled_before_they_become_wide_rows(spark, sf001, capsys):
    """Else a task holds a wide row for every hour in its part of the files."""
    ex.station_hour_series(spark, sf001).explain()
    before = capsys.readouterr().out.split("Exchange hashpartitioning(stationcode", 1)[1]
    assert "HashAggregate" not in before
