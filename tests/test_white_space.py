"""White space other than blanks around countries and emails. All rows are made up."""

import datetime as dt

from orderlake.operators.masking import mask_customer_pii
from orderlake.operators.scd2 import dim_customer_scd2


def test_tabs_and_line_breaks_neither_open_versions_nor_change_tokens(spark):
    day = [dt.datetime(2023, 1, i, tzinfo=dt.timezone.utc) for i in range(1, 5)]
    rows = [(i, "7", "A", email, None, country, day[i], day[i]) for i, (country, email) in enumerate(
        [("UK", "a@x.org"), ("uk\t", "A@x.org\n"), (" UK\r\n", "\ta@x.org"), ("\nFrance", "b@x.org")])]
    changes = spark.createDataFrame(rows, "change_id long, customer_id string, full_name string, email string, phone string, country string, updated_at timestamp, extracted_at timestamp")
    assert [(r.version, r.country) for r in dim_customer_scd2(changes).orderBy("version").collect()] == [(1, "UK"), (2, "France")]
    tokens = [r.email_token for r in mask_customer_pii(changes, "made-up key").orderBy("change_id").collect()]
    assert len(set(tokens[:3])) == 1 and tokens[3] not in tokens[:3]
