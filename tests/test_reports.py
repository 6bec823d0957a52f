"""Box-score report parsing on hand-written reports of both layouts, and their variants.

The report texts below are made up for the test: invented teams, players and numbers laid out
the way the two report layouts print them.
"""

from __future__ import annotations

import pytest

CURRENT_REPORT = """Match Box Score
1 00:25 8-5,16-11,21-18 25-20
Harbor Owls
Set
1 2 3 4 5
Atts K E Eff K%
7 Stone Avery 4 5 4 20 10 2 .400 50% 1 . 2 1 3 . 5 1 13
9 Okafor-Lee Jo 2 2 2 . 1.000100% 30 1 . 2 . . 4 . 2
3 L D'Arcy Sam . . . . . 2 . . . 12 1 15 . .
2 00:31 6-8,14-16,20-21 26-24
12 Bench Kim . . .
Team Total 22 12 2 .455 55% 33 1 2 3 15 1 24 1 15
Mesa Foxes
04 Rivera Alex 3 4 32 7 11 -.12522% . . . 1 6 2 8 . 7
5 Van Dyke Robin 6 10 4 1 .300 40% . . . . . . 1 2 6
Team Total 42 11 12 -.024 26% . . . 1 6 2 9 2 13
Set Atts K E Eff SO% PS%
1 Footer Row 9 9 9 9 9 9 9 9 9 9 9 9 9 9"""

LEGACY_REPORT = """Match report
Harbor Owls Set
Vote Tot BP W-L Tot Err Pts Tot Err Pos% (Exc%) Tot Err Blo Pts Pts% BK Pts
7 Stone Avery 1 1 6.5 13 5 +8 12 1 2 4 . 100%(100%) 20 2 2 10 50% 1
3 L D'Arcy Sam . . -1 . . . 18 1 50% (22%) . . . . . .
Players total 13 5 +7 12 1 2 22 1 59% (36%) 20 2 2 10 50% 1
Mesa Foxes
Set
04 Rivera Alex 2 5.0 7 2 +2 9 1 . 6 1 33% (17%) 16 3 . 7 44% .
8 Nolan Pat 4.5 1 1 -1 3 . . . . . . 4 2 . . . 1
Players total 8 3 +1 12 1 . 6 1 33% (17%) 20 5 . 7 35% 1
1 Footer Row 9 9 9 9 9 9 9 9 9 9 9 9 9 9 9 9"""

TEAMS = ("Harbor Owls", "Mesa Foxes")


def _verdict(parsed, url):
    return {r["report_url"]: r for r in parsed.verdicts().collect()}.get(url)


def _failed_checks(parsed, url):
    return [r for r in parsed.checks().collect() if r["report_url"] == url and not r["match"]]


def test_backfill_summary_accounts_for_every_event(spark, sf_small):
    from statline.plans import pro

    rows = pro.report_backfill_summary(spark, sf_small).collect()
    assert rows
    for r in rows:
        assert r["events_listed"] >= r["with_report"] >= r["eligible"]
        assert r["eligible"] == r["loaded"] + r["unreadable_file"] + r["unknown_layout"] + r["no_players"]
        assert r["loaded"] == r["checksum_clean"] + r["checksum_flagged"]


REPORT_CASES = [
    ("assign_report_sections", "LINE_SECTIONS_SQL"),
    ("cut_report_footer", "FOOTER_STARTS_SQL"),
    ("parse_current_reports", "CURRENT_PLAYER_LINES_SQL"),
    ("parse_legacy_reports", "LEGACY_PLAYER_LINES_SQL"),
    ("extract_control_totals", "CONTROL_TOTALS_SQL"),
    ("team_stat_sums", "TEAM_SUMS_SQL"),
    ("reconcile_report_totals", "TOTALS_RECONCILIATION_SQL"),
    ("checksum_verdicts", "REPORT_VERDICTS_SQL"),
]


@pytest.mark.parametrize("job,sql", REPORT_CASES, ids=[c[0] for c in REPORT_CASES])
def test_report_jobs_match_reference_sql(spark, sf_small, duck_small, job, sql):
    from compare import diff_results
    from statline.plans import pro

    assert diff_results(getattr(pro, job)(spark, sf_small), duck_small, getattr(pro, sql)) is None


@pytest.mark.parametrize("job,sql", REPORT_CASES, ids=[c[0] for c in REPORT_CASES])
def test_report_jobs_match_reference_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    from compare import diff_results
    from statline.plans import pro

    assert diff_results(getattr(pro, job)(spark, odd), duck_odd, getattr(pro, sql)) is None


def test_page_extractor_runs_per_file_and_reports_failures(spark):
    from statline.sources.files import check_files, extract_pages

    # Made-up files for the test: a stand-in "document" format whose pages are separated by form feeds.
    def stand_in_extractor(content: bytes) -> list[str]:
        if not content.startswith(b"%PDF-"):
            raise ValueError("not a document")
        return content[5:].decode("utf-8", errors="replace").split("\f")

    good = b"%PDF-page one\fpage two\f"
    files = spark.createDataFrame(
        [("good", bytearray(good), len(good)), ("html", bytearray(b"<html>error</html>"), None),
         ("short", bytearray(b"%PDF-cut"), 100), ("no-length", bytearray(b"%PDF-only page"), None)],
        "report_url STRING, content BINARY, declared_length BIGINT")
    checks = {r["report_url"]: (r["accepted"], r["reason"]) for r in check_files(files).collect()}
    assert checks == {"good": (True, None), "html": (False, "not_pdf"), "short": (False, "truncated"),
                      "no-length": (True, None)}
    pages = extract_pages(files, stand_in_extractor).collect()
    by_url = {}
    for r in pages:
        by_url.setdefault(r["report_url"], []).append((r["page_no"], r["page_text"], r["error"]))
    assert sorted(by_url["good"]) == [(1, "page one", None), (2, "page two", None), (3, "", None)]
    assert by_url["html"][0][0] is None and "not a document" in by_url["html"][0][2]
    assert by_url["no-length"] == [(1, "only page", None)]


def test_landed_json_files_become_payload_rows(spark, tmp_path):
    from statline.sources.landing import read_landed_json

    # Made-up responses for the test, saved as files under key=value folders.
    day = tmp_path / "sport=volleyball-men" / "division=d1" / "board_date=2026-01-05"
    day.mkdir(parents=True)
    (day / "r1.json").write_text('{"games": [\n  {"game": {"gameID": "7", "gameState": "final"}}\n]}\n')
    (day / "r2.json").write_text('{"games": [')
    rows = {r["path"].rsplit("/", 1)[-1]: r for r in read_landed_json(spark, str(tmp_path)).collect()}
    assert set(rows) == {"r1.json", "r2.json"}
    assert rows["r1.json"]["sport"] == "volleyball-men" and str(rows["r1.json"]["board_date"]) == "2026-01-05"
    assert rows["r1.json"]["payload"].count("\n") == 3


def test_downloaded_files_join_their_manifest(spark, tmp_path):
    from statline.sources.files import check_files
    from statline.sources.landing import read_downloaded_files

    # Made-up downloads for the test: a document, an error page and a cut-short body.
    (tmp_path / "a.pdf").write_bytes(b"%PDF-1.7 body")
    (tmp_path / "b.pdf").write_bytes(b"<html>503</html>")
    (tmp_path / "c.pdf").write_bytes(b"%PDF-1.7 bo")
    manifest = spark.createDataFrame(
        [("u/a", "a.pdf", 13), ("u/b", "b.pdf", None), ("u/c", "c.pdf", 13), ("u/d", "d.pdf", None)],
        "report_url STRING, file_name STRING, declared_length BIGINT")
    files = read_downloaded_files(spark, str(tmp_path), manifest)
    reasons = {r["report_url"]: r["reason"] for r in check_files(files).collect()}
    assert reasons == {"u/a": None, "u/b": "not_pdf", "u/c": "truncated", "u/d": "not_pdf"}
