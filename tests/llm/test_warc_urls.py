from orderlake.llm import warc
from orderlake.llm.tables import Workspace


def test_pages_with_control_characters_in_their_urls_come_back(spark, scratch):
    """Made-up URLs with white space and control characters anywhere."""
    urls = ["http://b.com\n", "\thttp://b.com/x", "http://b\t.com/a b", "ht\ntp://b.com", "http://b.com/\r\n?q=\x00\x0b\x1c ", "\n", "http://b.com:8\n0/y", "a\rb", "http://ü.example/\xa0"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "url html", "1 key", "2 archive").write.parquet(f"{scratch}/pages.parquet")
    assert sorted(r.page_id for r in warc.archived_pages(spark, scratch).collect()) == list(range(len(urls)))


def test_records_are_read_by_several_tasks(spark):
    pages = spark.range(3000).selectExpr("id page_id", "concat('http://a.example/', id) url", "array_join(transform(sequence(1, 20), i -> sha2(concat(id, '-', i), 256)), '') html")
    archive = warc.Archive(Workspace(spark, "test"))
    archive.write(pages.coalesce(1))
    found = archive.find(pages)
    assert found.count() == 3000
    assert len([n for n in found.rdd.glom().map(len).collect() if n]) > 1
