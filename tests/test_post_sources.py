"""Test ingestion of post archives, post dumps and word lists."""

import json
from datetime import UTC, datetime

import pytest

from marketlens.jobs.post_upkeep import validate_dump_lines
from marketlens.plans import inputs
from marketlens.plans.posts.queries import merge_post_dumps
from marketlens.sources import word_lists
from marketlens.sources.post_archive import read_post_archive, with_post_times
from marketlens.sources.post_dumps import parse_dump_lines, read_dump_folder
from marketlens.sources.tables import MissingColumnsError
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.samples import entry, read_table_rows, table

# Synthetic feed lines that are deliberately malformed or have unexpected types.
EDGE_CASE_LINES = [
    "",
    " \t\r",
    "null",
    "[1]",
    '{"id":1} trailing',
    '{"id":1},{"id":2}',
    '{"id":1}]',
    "{'id':1}",
    '{"id":01}',
    '{"id":1,}',
    '{"id":1,"text":"raw\ttab"}',
    '{"id":1,"geo":{"latitude":NaN}}',
    ' {"id":9223372036854775807} ',
    '{"id":-9223372036854775808}',
    '{"id":9223372036854775808}',
    '{"id":"7"}',
    '{"id":7.0}',
    '{"id":1e3}',
    '{"id":true}',
    '{"ID":7}',
    '{"id":7,"delete":{"id":8}}',
    '{"id":7,"delete":{"id":"8"}}',
    '{"id":7,"text":5,"retweet_count":"100+","user":"x","geo":{"latitude":"","longitude":3}}',
    '{"id":7,"text":"\\u00e9\\ud83d\\udcc8\\n","retweet_count":2.0,"geo":{"latitude":1e1}}',
    '{"id":7,"entities":{"hashtags":[{"text":"a"},null,{"text":1},"b",{"text":"a"}]}}',
    '{"id":7,"entities":{"hashtags":{"text":"a"}},"created_at":5}',
]


def _get_typed_field(value, path, *types):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    is_valid = type(value) in types and (types != (int,) or -(2**63) <= value < 2**63)
    return types[0](value) if is_valid else None


def _parse_timestamp(text):
    try:
        timestamp = datetime.strptime(text or "", "%a %b %d %H:%M:%S %z %Y")
    except ValueError:
        return None
    is_canonical = text[4:] == f"{timestamp:%b %d %H:%M:%S %z %Y}"
    return timestamp.astimezone(UTC).replace(tzinfo=None) if is_canonical else None


def _parse_line(payload):
    null_fields = [None] * 7
    try:
        record = json.loads(payload, parse_constant=int)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed" if payload.strip(" \t\r\n") else "blank", None, *null_fields
    if _get_typed_field(record, "delete.id", int) is not None:
        return "delete", record["delete"]["id"], *null_fields
    if _get_typed_field(record, "id", int) is None:
        return "other", None, *null_fields
    tags = [
        _get_typed_field(tag, "text", str)
        for tag in _get_typed_field(record, "entities.hashtags", list) or []
    ]
    return (
        "post",
        record["id"],
        _parse_timestamp(_get_typed_field(record, "created_at", str)),
        _get_typed_field(record, "text", str),
        _get_typed_field(record, "retweet_count", int),
        _get_typed_field(record, "user.screen_name", str),
        _get_typed_field(record, "geo.latitude", float, int),
        _get_typed_field(record, "geo.longitude", float, int),
        [tag for tag in tags if tag is not None],
    )


def test_dump_parsing_matches_reference_json_parser(spark, small_data, output):
    lines = [tuple(row.values()) for row in read_table_rows(small_data, "post_dumps")]
    lines += enumerate(EDGE_CASE_LINES)
    parsed_df = validate_dump_lines(table(spark, "post_dumps", lines), output)
    assert_same_rows(
        parsed_df, [(line_id, *_parse_line(payload)) for line_id, payload in lines]
    )
    malformed_lines = [line for line in lines if _parse_line(line[1])[0] == "malformed"]
    assert_same_rows(spark.read.parquet(f"{output}/malformed"), malformed_lines)


def test_backfill_matches_row_by_row_merge(spark, odd_data):
    columns = ["entry_id", "post_id", "created_at", "author", "title", "retweet_count"]
    archive_rows = to_sorted_rows(inputs.posts(spark, odd_data), *columns)
    posts = {post_id: ["kept", *fields] for _, post_id, *fields in archive_rows}
    dump_rows = sorted(
        tuple(row.values()) for row in read_table_rows(odd_data, "post_dumps")
    )
    parsed_lines = [_parse_line(payload) for _, payload in dump_rows]

    def nulls_first_key(count):
        return count is not None, count or 0

    sorted_by_retweets = sorted(parsed_lines, key=lambda line: nulls_first_key(line[4]))
    incoming_posts = {
        line[1]: line[2:6] for line in sorted_by_retweets if line[0] == "post"
    }
    for post_id, (created_at, text, count, author) in incoming_posts.items():
        post = posts.setdefault(post_id, ["inserted", created_at, author, text, count])
        if nulls_first_key(count) > nulls_first_key(post[-1]):
            post[0], post[-1] = "updated", count
    deleted_ids = {line[1] for line in parsed_lines if line[0] == "delete"}
    expected = [
        (post_id, *post)
        for post_id, post in posts.items()
        if post_id not in deleted_ids
    ]
    assert_same_rows(merge_post_dumps(spark, odd_data), expected)


def test_dump_line_ids_are_sequential_across_files(spark, tmp_path):
    (tmp_path / "1.json").write_text('{"id":5}\r\n\n{"id":')
    (tmp_path / "2.json").write_text('{"delete":{"id":5}}\n')
    parsed_df = parse_dump_lines(read_dump_folder(spark, str(tmp_path)))
    expected_kinds = ["post", "blank", "malformed", "delete"]
    assert to_sorted_rows(parsed_df, "line_id", "kind") == list(
        enumerate(expected_kinds, start=1)
    )


@pytest.mark.parametrize("source_format", ["parquet", "json", "orc"])
def test_archive_reads_consistently_across_formats(spark, tmp_path, source_format):
    rows = [
        entry(1, "a\nb", post_id=2**60 + 1, hashtags=["x", None]),
        entry(2, created_at="junk"),
    ]
    entries_df = table(spark, "post_archive", rows)
    entries_df.drop("latitude").write.save(f"{tmp_path}/whole", source_format)
    entries_df.drop("title", "author").write.save(f"{tmp_path}/partial", source_format)

    actual_df = read_post_archive(spark, f"{tmp_path}/whole", source_format)
    assert_same_rows(actual_df, with_post_times(entries_df))
    with pytest.raises(MissingColumnsError, match="author, title"):
        read_post_archive(spark, f"{tmp_path}/partial", source_format)


def test_stop_word_reader_ignores_invalid_utf8_bytes(spark, tmp_path):
    path = tmp_path / "stop.txt"
    # The invalid UTF-8 bytes are deliberate test data.
    path.write_bytes(
        b"wat\xffch\r\n\n \tThe\t\nthe\n\xc3\x9cBER\n\xe2\x82\ncut\xe2\x82x"
    )
    words = to_sorted_rows(word_lists.read_stop_word_file(spark, str(path)))
    assert words == [("cutx",), ("the",), ("watch",), ("über",)]
