"""URL blocklist and allowlist tests. All sites and list entries are synthetic."""

import random
from datetime import timedelta

from payledger.llm.url_lists import (
    ACTIONS,
    drop_blocked,
    evaluate_captures,
    build_validity_intervals,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import collect_sorted, with_conflicting_columns
from tests.tables import NOON, make_df, collect_tuples

CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"
ENTRY_SCHEMA = (
    "pattern string, action string, category string, "
    "effective_at timestamp_ntz, expires_at timestamp_ntz"
)


def timestamp_for_day(day: int | None):
    return None if day is None else NOON + timedelta(days=day)


def make_url_list(spark, rows: list[tuple]):
    entries = [
        (pattern, action, None, timestamp_for_day(start), timestamp_for_day(end))
        for pattern, action, start, end in rows
    ]
    return make_df(spark, ENTRY_SCHEMA, entries)


def reference_action(
    entries: list[tuple], host: str, path: str, day: int
) -> str | None:
    """Return the action in effect for a capture, using a brute-force scan of all entries."""
    active_rules = []
    for pattern in {entry[0] for entry in entries}:
        domain, _, path_prefix = pattern.partition("/")
        path_matches = not path_prefix or f"{path}/".startswith(f"/{path_prefix}/")
        if path_matches and f".{host}".endswith(f".{domain}"):
            history = [
                (start, ACTIONS.index(action), 99 if end is None else end)
                for entry_pattern, action, start, end in entries
                if entry_pattern == pattern and start <= day
            ]
            _, priority, end = max(history, default=(0, 0, 0))
            if priority and day < end:
                active_rules.append(
                    (domain.count("."), len(path_prefix), ACTIONS[priority])
                )
    return max(active_rules, default=[None])[-1]


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A.test", "block", 1, None),
        ("a.test.", " Remove", 3, None),
        ("http://a.test/", "allow", 5, 9),
        ("a.test", "block", 5, 7),
        ("a.test", "block", 5, 7),
        ("b.test/x/", "block", 2, None),
        ("c.test", "block", 4, 4),
        *[(None, "block", 1, None), ("/x", "block", 1, None)],
        *[
            ("a.test", None, 2, None),
            ("a.test", "ban", 2, None),
            ("a.test", "allow", None, None),
        ],
    ]
    intervals = build_validity_intervals(
        with_conflicting_columns(make_url_list(spark, entries))
    ).drop("category")
    assert collect_tuples(intervals) == [
        ("a.test", "block", timestamp_for_day(1), timestamp_for_day(3)),
        ("a.test", "block", timestamp_for_day(5), timestamp_for_day(7)),
        ("b.test/x", "block", timestamp_for_day(2), None),
    ]


def test_matches_brute_force_for_skewed_host_with_long_history(spark, many_partitions):
    rng = random.Random(3)
    hosts = ["hot.test"] * 4 + [
        "www.hot.test",
        "a.www.hot.test",
        "shot.test",
        "other.example",
    ]
    paths = ["", "", "/a", "/a/b", "/ab", "/a/b/c"]
    entries = [
        (rng.choice(hosts) + rng.choice(paths[:4]), rng.choice(ACTIONS), start, end)
        for start in rng.choices(range(40), k=150)
        for end in [rng.choice([None, start + rng.randrange(5)])]
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-2, 45))
        for _ in range(900)
    ]
    rows = [
        (n, f"https://{host}{path}", timestamp_for_day(day))
        for n, (host, path, day) in enumerate(captures)
    ]
    result_df = evaluate_captures(
        make_df(spark, CAPTURE_SCHEMA, rows), make_url_list(spark, entries)
    )
    actions = [reference_action(entries, *capture) for capture in captures]
    expected = [(n, action, action == "block") for n, action in enumerate(actions)]
    assert collect_tuples(result_df, "page_id", "action", "blocked") == expected
    assert set(actions) == {None, "allow", "block"}
    assert not any(
        op in get_physical_plan(result_df)
        for op in ("Python", "Arrow", "Nested", "Cartesian")
    )


def test_handles_edge_case_captures(spark):
    blocked_urls = [
        "HTTP://user:pw@WWW.Bad.test.:8080//%61ds/x?q#f",
        " bad.test/ads",
        "//bad.test/ads/%",
    ]
    blocked_urls += ["http://" + "x." * 9000 + "bad.test/ads" + "/x" * 9000]
    allowed_urls = [
        None,
        "",
        "://",
        "http://[::1]:80/ads",
        "http://bad.test@ok.test/ads",
    ]
    allowed_urls += [
        "http://ok.test/?u=http://bad.test/ads",
        "http://bad.test/Ads",
        "bad.test?x=/ads",
    ]
    rows = [
        (None, url, timestamp_for_day(1)) for url in 2 * (blocked_urls + allowed_urls)
    ] + [(1, "bad.test/ads", None)]
    captures = with_conflicting_columns(make_df(spark, CAPTURE_SCHEMA, rows))
    entries = make_url_list(spark, [("bad.test/ads", "block", 1, None)])
    results = evaluate_captures(captures, entries).collect()
    assert len(results) == len(rows)
    assert sorted(row.url for row in results if row.blocked) == sorted(2 * blocked_urls)
    expected = [
        row for row in collect_sorted(captures) if row[0] or row[1] not in blocked_urls
    ]
    assert collect_sorted(drop_blocked(captures, entries)) == expected


def test_empty_tables_block_nothing(spark):
    captures = [(1, "a.test", timestamp_for_day(1))]
    entries = [("a.test", "block", 0, None)]
    assert (
        drop_blocked(
            make_df(spark, CAPTURE_SCHEMA, captures), make_url_list(spark, [])
        ).count()
        == 1
    )
    assert evaluate_captures(
        make_df(spark, CAPTURE_SCHEMA, []), make_url_list(spark, entries)
    ).isEmpty()
