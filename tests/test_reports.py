"""Per-file accuracy, daily cluster shares and the probe delay report."""

from tests.oracle import assert_same, duck
from vecfold.plans import cluster_jobs as cj
from vecfold.plans import knn_jobs as kj


def test_accuracy_by_file_matches_sql(spark, sf001):
    assert_same(kj.accuracy_by_file(spark, sf001), kj.ACCURACY_BY_FILE_SQL, sf001, key=[0])


def test_profile_share_by_day_matches_sql(spark, sf001):
    assert_same(cj.profile_share_by_day(spark, sf001), cj.PROFILE_SHARE_BY_DAY_SQL, sf001, key=[0, 1])


def test_probe_delays_against_exact_counts(spark, data_root):
    root = f"{data_root}/odd"
    got = {r["device"]: r for r in kj.probe_delays(spark, root).collect()}
    exact = duck(root).execute("""
        WITH f AS (SELECT device, probe_id, count(*) AS deliveries,
                          min(epoch(received_at) - epoch(sent_at)) AS delay_s
                   FROM probe_lines GROUP BY device, probe_id)
        SELECT device, count(*) AS probes, sum(deliveries) AS deliveries,
               count(*) FILTER (WHERE delay_s > 3600) AS late, list(delay_s ORDER BY delay_s) AS delays,
               max(delay_s) AS mx
        FROM f GROUP BY device""").fetchall()
    assert set(got) == {r[0] for r in exact}
    for device, probes, deliveries, late, delays, mx in exact:
        g = got[device]
        assert (g["probes"], g["deliveries"], g["redeliveries"], g["late_probes"]) == (
            probes, deliveries, deliveries - probes, late)
        assert abs(g["max_delay_s"] - mx) < 1e-3
        # the median is one of the delays, within one percent of rank of the middle
        assert min(abs(g["median_delay_s"] - d) for d in delays) < 1e-3
        rank = sorted(delays).index(min(delays, key=lambda d: abs(d - g["median_delay_s"]))) + 1
        assert abs(rank - 0.5 * len(delays)) <= 0.01 * len(delays) + 1
