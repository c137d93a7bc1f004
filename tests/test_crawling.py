import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from ragloom.functions.packing import ChunkSettings
from ragloom.models.embedding import HashingEmbedder
from ragloom.operators.crawling import Selector, find_reachable_urls
from ragloom.plans import corpus
from ragloom.plans.index import run_crawl_and_search, refresh_corpus
from ragloom.queries import crawling
from ragloom.sources import sitemaps
from ragloom.sources.web import (
    HttpTransport,
    RecordedTransport,
    RetryPolicy,
    fetch_pages,
)
from tests import brute_force
from tests.builders import make_strict_embedder
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    get_executed_plan,
    read_rows,
    collect_sorted_tuples,
)

UNFILTERED_CHUNK_SETTINGS = ChunkSettings(min_tokens=0)


class NoFetchTransport:
    def fetch(self, urls):
        raise AssertionError("nothing should be fetched")


def make_sitemap(*urls):
    entries = "".join(f"<url><loc>{url}</loc></url>" for url in urls)
    return f'<urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">{entries}</urlset>'.encode()


@pytest.fixture(scope="module")
def responses(folder):
    return read_rows(folder, "web_responses")


@pytest.fixture
def site(table):
    """Return a factory that builds a Crawl from a mapping of URL to page text.

    All URLs are listed in one sitemap. A URL mapped to None responds with a 404.
    """

    def make_crawl_config(pages):
        rows = [
            ("https://a/sitemap.xml", 1, 200, "application/xml", make_sitemap(*pages))
        ]
        for url, text in pages.items():
            rows.append(
                (
                    url,
                    1,
                    200 if text else 404,
                    "text/html",
                    f"<main>{text}</main>".encode(),
                )
            )
        return corpus.Crawl(
            "https://a/sitemap.xml",
            RecordedTransport(table("web_responses", rows)),
            Selector("main"),
        )

    return make_crawl_config


def test_sitemap_urls(spark, folder, responses):
    urls_by_sitemap = brute_force.sitemaps(responses)
    expected = [
        (sitemap_url, position, url)
        for sitemap_url, urls in urls_by_sitemap.items()
        for position, url in enumerate(urls or ())
    ]
    assert_same_rows(crawling.sitemap_urls(spark, folder), expected)


def test_sitemaps_read_from_directory_respect_max_urls(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "good.xml").write_bytes(
        make_sitemap(" ", "\xa0a&amp;b ", "<![CDATA[c]]><!-- x -->d", "e")
    )
    (tmp_path / "cut.xml").write_bytes(make_sitemap("f")[:-3])
    (tmp_path / "notes.txt").write_bytes(make_sitemap("g"))
    parsed = sitemaps.parse_sitemaps(
        sitemaps.read_sitemaps(spark, str(tmp_path), NoFetchTransport()), max_urls=2
    )
    assert collect_sorted_tuples(
        sitemaps.explode_sitemap_urls(parsed), "position", "url"
    ) == [(0, "a&b"), (1, "cd")]
    [(url, reason, detail)] = collect_sorted_tuples(
        sitemaps.get_malformed_sitemaps(parsed)
    )
    assert (
        url.endswith("cut.xml")
        and reason == "malformed_sitemap"
        and detail.startswith("ParseError")
    )


def walk(urls_by_sitemap):
    for root in (url for url in urls_by_sitemap if url.endswith("/sitemap.xml")):
        depths, queue = {root: 0}, [root]
        for url in queue:
            unvisited = [
                link
                for link in dict.fromkeys(urls_by_sitemap.get(url) or ())
                if link not in depths
            ]
            depths |= dict.fromkeys(unvisited, depths[url] + 1)
            queue += unvisited
        yield from (
            (root, url, depth, url in urls_by_sitemap) for url, depth in depths.items()
        )


def test_sitemap_index_walk(spark, folder, responses):
    assert_same_rows(
        crawling.sitemap_index_walk(spark, folder),
        walk(brute_force.sitemaps(responses)),
    )


def test_sitemap_traversal_handles_cycles_and_finds_shortest_paths(frame, monkeypatch):
    monkeypatch.setattr("ragloom.operators.crawling._LEVELS_PER_PLAN", 2)
    urls_by_sitemap = {
        "a/sitemap.xml": ["a/sitemap.xml", "one", "one", "broken"],
        "one": ["two", "near", "b/sitemap.xml"],
        "two": ["near", "far", "a/sitemap.xml"],
        "b/sitemap.xml": ["two"],
        "c/sitemap.xml": None,
        "broken": None,
        "unlinked": ["hidden"],
    }
    assert_same_rows(
        find_reachable_urls(
            frame("sitemap_url string, urls array<string>", urls_by_sitemap.items())
        ),
        walk(urls_by_sitemap),
    )


def test_http_transport_retries_match_recorded_transport(spark, folder, responses):
    recorded = {
        (row["url"], row["attempt"]): (row["status"], row["body"]) for row in responses
    }

    def open_client(connections):
        attempts = Counter()

        def get(url, timeout):
            assert (connections, timeout) == (4, 2.5)
            attempts[url] += 1
            status, body = recorded.get((url, attempts[url]), (None, None))
            if status is None:
                raise ConnectionError(url)
            return status, body

        return get

    archive = spark.read.parquet(f"{folder}/web_responses.parquet")
    http_transport = HttpTransport(
        RetryPolicy(backoff_factor=0),
        timeout=2.5,
        threads=4,
        tasks=2,
        open_client=open_client,
    )
    replayed = fetch_pages(archive, RecordedTransport(archive)).drop("error")
    assert collect_sorted_tuples(
        fetch_pages(archive, http_transport).drop("error")
    ) == collect_sorted_tuples(replayed)


def test_invalid_url_is_reported_as_failed_fetch(frame):
    [row] = fetch_pages(
        frame("url string", [("not a url",)]), HttpTransport(RetryPolicy(0), tasks=1)
    ).collect()
    assert (row.attempts, row.outcome) == (
        1,
        "retries_spent",
    ) and "not a url" in row.error


def test_retry_backoff_is_exponential():
    assert [RetryPolicy().pause(n_failures) for n_failures in (1, 2, 3)] == [3, 6, 12]


def test_extract_main_content(spark, folder):
    pages = read_rows(folder, "pages")
    texts = [brute_force.element(row["html"] or "", "article") for row in pages]
    expected = [
        (row["page_id"], row["url"], text, text is not None)
        for row, text in zip(pages, texts)
    ]
    assert_same_rows(crawling.extract_main_content(spark, folder), expected)


def test_ingest_documentation(spark, folder, responses):
    assert_same_rows(
        crawling.ingest_documentation(spark, folder),
        brute_force.extract_crawled_documents(responses).items(),
    )


def test_ingest_is_idempotent_and_records_failures(warehouse, site):
    crawl = site({"https://a/1": "one", "https://a/2": None})
    first_result = collect_sorted_tuples(corpus.ingest(warehouse, crawl))
    assert first_result == [("https://a/1", "<main>one</main>")]
    assert collect_sorted_tuples(warehouse.table("crawl_failures").read()) == [
        ("https://a/2", "http_error", "status 404")
    ]
    assert (
        collect_sorted_tuples(
            corpus.ingest(warehouse, replace(crawl, transport=NoFetchTransport()))
        )
        == first_result
    )


def test_empty_crawl_raises_and_leaves_documents_unchanged(warehouse, site, table):
    empty_crawl = replace(site({"https://a/1": "one"}), selector=Selector("article"))
    with pytest.raises(corpus.EmptyCrawlError):
        corpus.ingest(warehouse, empty_crawl)
    assert not warehouse.table("raw_docs").exists()

    warehouse.table("raw_docs").replace(table("raw_docs", [("old", "text")]))
    with pytest.raises(corpus.EmptyCrawlError):
        corpus.recrawl_documents(warehouse, empty_crawl)
    assert collect_sorted_tuples(warehouse.table("raw_docs").read()) == [
        ("old", "text")
    ]


def test_rejects_empty_names():
    for build in (
        lambda: corpus.Crawl(" "),
        lambda: corpus.CorpusTables(documents=""),
        lambda: Selector(""),
    ):
        with pytest.raises(ValueError, match="must not be empty"):
            build()


def test_ingest_loss_report(spark, folder, responses):
    url_counts = Counter(
        url for urls in brute_force.sitemaps(responses).values() for url in urls or ()
    )
    last_attempts = brute_force.get_last_attempts(responses, set(url_counts))
    documents = brute_force.extract_crawled_documents(responses)
    stats_by_host = defaultdict(list)
    for url, count in url_counts.items():
        failed = last_attempts[url]["status"] != 200
        stats_by_host[brute_force.host(url)].append(
            (count, 1, failed, not failed and url not in documents, url in documents)
        )
    expected = [(host, *map(sum, zip(*rows))) for host, rows in stats_by_host.items()]
    assert_same_rows(crawling.ingest_loss_report(spark, folder), expected)


def test_refresh_documents(spark, folder, responses):
    crawled = brute_force.extract_crawled_documents(responses)
    stored = brute_force.get_stored_documents(read_rows(folder, "raw_docs"))
    changes = dict.fromkeys(stored, "removed") | dict.fromkeys(crawled, "new")
    changes |= {
        url: "unchanged" if crawled[url] == stored[url] else "changed"
        for url in crawled.keys() & stored.keys()
    }
    expected = [(url, change, crawled.get(url)) for url, change in changes.items()]
    assert_same_rows(crawling.refresh_documents(spark, folder), expected)


def test_refresh_chunks_matches_chunking_initial_ingest(spark, folder, responses):
    expected = brute_force.chunk_documents(
        brute_force.extract_crawled_documents(responses)
    )
    assert_same_rows(crawling.refresh_chunks(spark, folder).drop("id"), expected)


def make_failing_settings(*forbidden_texts):
    """Return chunk settings whose tokenizer fails on any of the given texts.

    The tokenizer name is fixed, so the settings count as unchanged between runs.
    """

    def tokenizer(texts):
        assert not set(forbidden_texts) & set(texts)
        return [1] * len(texts)

    tokenizer.name = "allergic"
    return replace(UNFILTERED_CHUNK_SETTINGS, tokenizer=tokenizer)


def test_refresh_corpus_resumes_updates_incrementally_and_applies_new_settings(
    warehouse, site, stop_before
):
    def run_refresh(run_id, crawl, settings, *embeddable_texts):
        index = refresh_corpus(
            warehouse,
            crawl,
            make_strict_embedder(*embeddable_texts),
            run_id=run_id,
            settings=settings,
        )
        return [content for (content,) in collect_sorted_tuples(index, "content")]

    first_crawl = site({"https://a/1": "one two three", "https://a/2": "old"})
    assert run_refresh(
        "march", first_crawl, make_failing_settings(), "one two three", "old"
    ) == ["old", "one two three"]
    second_crawl = site({"https://a/1": "one two three", "https://a/2": "new"})
    no_rechunk_settings = make_failing_settings("one two three")
    stop_before("doc_chunks")
    with pytest.raises(SimulatedCrash):
        run_refresh("april", second_crawl, no_rechunk_settings)
    assert run_refresh(
        "april",
        replace(second_crawl, transport=NoFetchTransport()),
        no_rechunk_settings,
        "new",
    ) == ["new", "one two three"]
    small_chunk_settings = replace(UNFILTERED_CHUNK_SETTINGS, max_tokens=2, overlap=0)
    assert run_refresh(
        "april", second_crawl, small_chunk_settings, "one two", "three"
    ) == ["new", "one two", "three"]


def test_refresh_corpus(spark, folder, responses):
    snapshots = brute_force.get_stored_documents(
        read_rows(folder, "raw_docs")
    ), brute_force.extract_crawled_documents(responses)
    before, after = (
        {
            (url, chunk_no): text
            for url, chunk_no, text in brute_force.chunk_documents(snapshot)
        }
        for snapshot in snapshots
    )

    def classify_change(old, new, labels):
        return labels[
            0 if old is None else 1 if new is None else 2 if old != new else 3
        ]

    expected = []
    for key in before.keys() | after.keys():
        change = classify_change(
            *(snapshot.get(key[0]) for snapshot in snapshots),
            ["new", "removed", "changed", "unchanged"],
        )
        action = classify_change(
            before.get(key),
            after.get(key),
            ["inserted", "deleted", "reembedded", "kept"],
        )
        expected.append((*key, change, action, after.get(key), key in after))
    refreshed = crawling.refresh_corpus(spark, folder)
    assert_same_rows(
        refreshed.withColumn("embedding", refreshed.embedding.isNotNull()), expected
    )
    scans = [
        line for line in get_executed_plan(refreshed).splitlines() if "FileScan" in line
    ]
    assert sum("action#" in scan for scan in scans) == 1


def test_refresh_rechunks_only_changed_pages(warehouse, site):
    before = site(
        {"https://a/same": "same", "https://a/edited": "old", "https://b/gone": "gone"}
    )
    corpus.prepare_corpus(
        warehouse, before, run_id="first", settings=make_failing_settings()
    )
    after = site(
        {
            "https://a/same": "same",
            "https://a/edited": "new",
            "https://c/added": "added",
        }
    )
    chunks = corpus.refresh_chunks(warehouse, after, make_failing_settings("same"))
    assert collect_sorted_tuples(chunks, "host", "content") == [
        ("a", "new"),
        ("a", "same"),
        ("c", "added"),
    ]
    outdated = [
        ("https://a/edited", "changed"),
        ("https://b/gone", "removed"),
        ("https://c/added", "new"),
    ]
    assert collect_sorted_tuples(warehouse.table("outdated_urls").read()) == outdated


def test_prepare_corpus(spark, folder, responses):
    chunks = crawling.prepare_corpus(spark, folder)
    expected = brute_force.chunk_documents(
        brute_force.extract_crawled_documents(responses)
    )
    assert_same_rows(
        chunks.drop("id"), [(brute_force.host(row[0]), *row) for row in expected]
    )
    assert len(set(collect_sorted_tuples(chunks, "id"))) == len(expected)


def test_ingest_new_hosts_skips_only_existing_hosts(warehouse, site):
    corpus.ingest_new_hosts(warehouse, site({"https://a/1": "old"}), run_id="first")
    stored = corpus.ingest_new_hosts(
        warehouse, site({"https://a/1": "new", "https://b/1": "other"}), run_id="second"
    )
    assert collect_sorted_tuples(stored.read(), "host", "text") == [
        ("a", "<main>old</main>"),
        ("b", "<main>other</main>"),
    ]
    assert collect_sorted_tuples(warehouse.table("fetched_pages").read(), "url") == [
        ("https://b/1",)
    ]


def test_sitemap_to_search(spark, folder, responses):
    chunks = brute_force.chunk_documents(
        brute_force.extract_crawled_documents(responses)
    )
    chunks_per_host = Counter(brute_force.host(url) for url, *_ in chunks)
    hits_by_probe = defaultdict(list)
    for probe_url, *hit in collect_sorted_tuples(
        crawling.sitemap_to_search(spark, folder)
    ):
        hits_by_probe[probe_url].append(hit)
    assert hits_by_probe.keys() == {url for url, *_ in chunks}
    for probe_url, hits in hits_by_probe.items():
        ranks, urls, chunk_nos, scores = zip(*hits)
        assert list(ranks) == list(
            range(1, min(5, chunks_per_host[brute_force.host(probe_url)]) + 1)
        )
        assert len(set(zip(urls, chunk_nos))) == len(hits) and list(scores) == sorted(
            scores, reverse=True
        )
        assert set(map(brute_force.host, urls)) == {brute_force.host(probe_url)}
    assert sum(
        probe_url in [hit[1] for hit in hits]
        for probe_url, hits in hits_by_probe.items()
    ) >= 0.95 * len(hits_by_probe)


def test_search_returns_exact_top_k_for_large_host(warehouse, frame, monkeypatch):
    rng = random.Random(0)
    embedder = HashingEmbedder()
    words = [f"word{n}" for n in range(2000)]
    texts = [" ".join(rng.sample(words, 25)) for _ in range(3000)]
    rows = [(n, "a", f"https://a/{n:04}", 0, text) for n, text in enumerate(texts)]
    warehouse.table("doc_chunks").replace(
        frame("id long, host string, url string, chunk_no int, content string", rows)
    )
    monkeypatch.setattr(
        "ragloom.plans.index.prepare_corpus", lambda *args, **kwargs: None
    )
    hits = run_crawl_and_search(warehouse, None, embedder, run_id="first")
    actual_scores = np.reshape(
        [
            score
            for *_, score in collect_sorted_tuples(hits, "probe_url", "rank", "score")
        ],
        (len(texts), 5),
    )

    vectors = embedder(texts)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_scores = -np.sort(-vectors @ vectors.T)[:, :5]
    assert np.count_nonzero(abs(actual_scores - expected_scores) > 1e-5) == 0


def test_corpus_job_resumes_at_first_unfinished_task(warehouse, site, stop_before):
    crawl = site({"https://a/1": "apples and pears", "https://a/2": "ships at sea"})

    def run_job(crawl):
        options = {"k": 1, "settings": UNFILTERED_CHUNK_SETTINGS}
        return run_crawl_and_search(
            warehouse, crawl, HashingEmbedder(), run_id="first", **options
        )

    offline_crawl = replace(crawl, transport=NoFetchTransport())
    for task, crawl_config in (("doc_chunks", crawl), ("chunk_index", offline_crawl)):
        stop_before(task)
        with pytest.raises(SimulatedCrash):
            run_job(crawl_config)
    chunks_version = warehouse.table("doc_chunks").version()
    assert collect_sorted_tuples(run_job(offline_crawl), "probe_url", "url") == [
        ("https://a/1",) * 2,
        ("https://a/2",) * 2,
    ]
    assert warehouse.table("doc_chunks").version() == chunks_version
