import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text
from tests.support import collect_sorted_rows
from touchline.llm.boilerplate import BoilerplateRule, remove_boilerplate, url_host
from touchline.runtime import session_settings

PAGES_SCHEMA = "doc_id long, url string, text string"


def test_boilerplate_is_removed_per_host(spark):
    pages = [
        ("https://a.example/1", "Menu\nfirst\n\nhalf", "first\n\nhalf", 1),
        (
            "https://WWW.A.example/2",
            " Menu \r\nsecond\n\nhalf\nMenu",
            "second\n\nhalf",
            2,
        ),
        ("http://a.example:80/3", "Menu", "", 1),
        ("https://a.example/4", None, None, 0),
        ("https://b.example/1", "Menu\nMenu\nMenu", "Menu\nMenu\nMenu", 0),
        (None, "Menu", "Menu", 0),
        ("not a url", "Menu", "Menu", 0),
    ]
    docs = create_df(
        spark, [(doc_id, *page[:2]) for doc_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    cleaned_df = remove_boilerplate(
        docs, url_host("url"), BoilerplateRule(ratio=0.5, min_pages=2)
    )
    assert collect_sorted_rows(cleaned_df) == [
        (doc_id, url, text, n_removed)
        for doc_id, (url, _, text, n_removed) in enumerate(pages)
    ]


def test_matches_reference_with_auto_broadcast_disabled(spark):
    rng = random.Random(1)
    texts = [
        "\n".join(f"line {int(300 ** rng.random())}" for _ in range(8))
        for _ in range(400)
    ]
    texts += [*EDGE_CASE_TEXTS, f"{generate_text(1, 100_000, line_words=3)}\nline 1"]
    pages = [(doc_id, rng.choice("aaaabbc"), text) for doc_id, text in enumerate(texts)]
    pages += pages[:3]
    pages_per_host = Counter(host for _, host, _ in pages)
    doc_freq = Counter(
        (host, line)
        for _, host, text in pages
        for line in set((text or "").split("\n"))
        if line.strip()
    )

    def clean_text(host, text):
        lines = text.split("\n")
        return "\n".join(
            line
            for line in lines
            if doc_freq[host, line] < 5
            or doc_freq[host, line] / pages_per_host[host] <= 0.02
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = collect_sorted_rows(
            remove_boilerplate(create_df(spark, pages, PAGES_SCHEMA), F.col("url")),
            "doc_id",
            "text",
        )
    assert result == sorted(
        (doc_id, text and clean_text(host, text)) for doc_id, host, text in pages
    )


def test_long_boilerplate_pages_can_be_filtered_downstream(spark):
    menu = "\n".join(f"entry {i}" for i in range(20_000))
    docs = create_df(
        spark,
        [(doc_id, "host", menu + "\nnews" * (doc_id == 0)) for doc_id in range(5)],
        PAGES_SCHEMA,
    )
    assert collect_sorted_rows(
        remove_boilerplate(docs, F.col("url")).filter("text <> ''")
    ) == [(0, "host", "news", 20_000)]
