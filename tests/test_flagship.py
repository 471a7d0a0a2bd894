"""The multi-IP alert over login reports against its reference SQL."""

from tests.conftest import assert_same_rows
from tripwire.plans import logins, reference_sql


def test_multi_ip_alert_batch_matches_reference(spark, sf001, duck):
    df = logins.multi_ip_alert_batch(spark, sf001)
    assert df.columns == ["window_start", "window_end", "account", "n_ips", "ips"]
    assert_same_rows(df, duck.sql(reference_sql("multi_ip_alert_batch")))
