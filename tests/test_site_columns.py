"""Site-level results made from a site's ordered visits."""

from __future__ import annotations

from faxsift.plans.crawl import with_site_columns

VISIT = ("struct<page_rank:int,url:string,outcome:string,error_class:string,error_message:string,"
         "hits:array<struct<hit_rank:int,number:string,digits:string,score:int,context:string,match_pos:int>>>")


def test_arrays_are_worked_out_once(spark):
    hit = (1, "555-010-1234", "5550101234", 16, "fax 555-010-1234", 4)
    home, sub = "http://a.example/", "http://a.example/fax"
    visits = [(0, home, "ok", None, None, []), (1, sub, "ok", None, None, [hit]), (2, home + "x", "error", "HTTPError", "404", [])]
    down = [(0, "http://b.example/", "error", "Timeout", None, []), (1, sub, "ok", None, None, [hit])]
    sites = with_site_columns(spark.createDataFrame([("a", visits), ("b", down)], f"website string, visits array<{VISIT}>"))
    rows = {r.website: (r.faxes_joined, r.found_on, r.errors) for r in sites.collect()}
    assert rows == {
        "a": ("555-010-1234", sub, f"Error fetching {home}x: HTTPError"),
        "b": (None, None, "Homepage error: Timeout: None"),
    }
    # Every copy of the messages' expression in the plan would be work done again for each site.
    assert sites._jdf.queryExecution().optimizedPlan().toString().count("Homepage error: ") == 1
