"""Whole-station QC runs."""

import pytest

from pmqc.plans import common, detectors, station_qc


@pytest.mark.parametrize("job", [station_qc.carbon_station_qc, station_qc.ion_station_qc, detectors.ion_outlier_masked_correlation],
                         ids=lambda job: job.__name__)
def test_reads_the_readings_once(spark, sf001, monkeypatch, job):
    reads = []
    read = common.read_readings
    monkeypatch.setattr(common, "read_readings", lambda *args: reads.append(args) or read(*args))
    assert job(spark, sf001).count() > 0
    assert len(reads) == 1
