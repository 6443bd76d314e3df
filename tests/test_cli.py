"""Command-line jobs on a small landed CSV made up for the test."""

from __future__ import annotations

import os

from shoplake.__main__ import main
from shoplake.sources.gold import read_gold

CSV = """event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2024-03-01 10:00:00 UTC,view,1,5,a.b,acme,1.50,7,s1
2024-03-01 10:05:00 UTC,purchase,1,5,a.b,acme,1.50,7,s1
2024-03-02 09:00:00 UTC,view,2,6,c,,2.00,8,s2
bad,view,2,6,c,,2.00,8,s2
"""


def test_jobs_from_the_command_line(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    with open(os.path.join(landing, "events-2024-03-02.csv"), "w") as fh:
        fh.write(CSV)
    silver, gold = os.path.join(scratch, "silver"), os.path.join(scratch, "gold")
    assert main(["bronze-to-silver", "--input", landing, "--output", silver], spark) == 0
    assert spark.read.parquet(silver).count() == 3
    assert main(["silver-to-gold", "--input", silver, "--output", gold,
                 "--processing-date", "2024-03-01"], spark) == 0
    row = read_gold(spark, gold).first()
    assert (row["total_views"], row["total_purchases"], row["total_revenue"]) == (1, 1, 1.5)
    assert main(["backfill", "--input", silver, "--output", gold], spark) == 0
    assert read_gold(spark, gold).select("processing_date").distinct().count() == 2
    assert main(["restate-day", "--input", silver, "--output", gold,
                 "--processing-date", "2024-03-05"], spark) == 0
    assert main(["audit", "--silver", silver, "--gold", gold], spark) == 0
