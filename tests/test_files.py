"""Test file ingestion from a landing directory. All file contents, including malformed ones, are synthetic."""

import pytest

from tallyhouse.plans.bronze import ingest_files
from tallyhouse.plans.lake import Lake
from tallyhouse.sources import files
from tests.compare import assert_rows

SCHEMA = "id bigint, name string, price double"


@pytest.fixture
def drop(tmp_path):
    def write_files(contents: dict[str, str]) -> str:
        (tmp_path / "drop").mkdir(exist_ok=True)
        for name, text in contents.items():
            (tmp_path / "drop" / name).write_bytes(text.encode())
        return str(tmp_path / "drop")

    return write_files


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def test_read_csv_handles_quoting_line_endings_and_ragged_rows(spark, drop):
    lines = [
        "id,name,price",
        '1,"pan, 12"" wide",9.50',
        "",
        "2, padded ,on request,surplus",
        '3,""',
        "4,é,",
    ]
    landing_dir = drop(
        {
            "a b+%20é.CSV": "\r\n".join(lines),
            "empty.csv": "",
            "header.csv": lines[0],
            "other.txt": "x\n1",
        }
    )
    untyped = files.read_csv(spark, landing_dir, SCHEMA, as_text=True)
    assert_rows(
        untyped.drop("source_file"),
        [
            ("1", 'pan, 12" wide', "9.50"),
            ("2", " padded ", "on request"),
            ("3", None, None),
            ("4", "é", None),
        ],
    )
    assert_rows(untyped.select("source_file").distinct(), [("a b+%20é.CSV",)])
    typed = files.read_csv(spark, landing_dir, SCHEMA)
    assert_rows(
        typed.select("price", "id"), [(9.5, 1), (None, 2), (None, 3), (None, 4)]
    )


def test_read_csv_raises_on_header_schema_mismatch(spark, drop):
    with pytest.raises(Exception, match="swapped.csv"):
        files.read_csv(
            spark, drop({"swapped.csv": "name,id,price\npan,1,2"}), SCHEMA
        ).collect()


def test_read_json_handles_objects_arrays_and_malformed_files(spark, drop):
    landing_dir = drop(
        {
            "one.Json": '{\n "id": 1,\n "price": "on request",\n "extra": {"id": 9}\n}',
            "many.json": '[\n{"id": 2, "price": 3},\n{"id": 2, "price": 3}, null, {}]',
            "cut.json": '[{"id": 5}, {"id": 6, "name": "ha',
            "none.json": "[ ]",
            "empty.json": "",
            "blank.json": "\n",
        }
    )
    assert_rows(
        files.read_json(spark, landing_dir, SCHEMA).drop("name"),
        [
            ("one.Json", 1, None),
            *[("many.json", 2, 3.0)] * 2,
            ("many.json", None, None),
            ("cut.json", None, None),
        ],
    )


def test_inference_merges_schemas_by_name_without_data_loss(lake, drop):
    landing_dir = drop(
        {
            "a[1].csv": "id,size,code\n1,2,7",
            "b.csv": "code,id\nX1,5000000000",
            "c.json": '[{"id": 3, "size": 1.5, "tags": ["x"], "odd name": {"OBJECT<": 1}, "nothing": null}]',
            "d.json": '{"id": 4, "tags": [], "in stock": true, "code": 8}',
            "e.json": '{"id": 5, "code": "Y"}',
        }
    )
    assert ingest_files(lake, landing_dir, "feeds") == 5
    loaded = lake.table("bronze/feeds").read()
    expected_types = {
        "id": "bigint",
        "size": "double",
        "code": "string",
        "tags": "array<string>",
        "in stock": "boolean",
    }
    assert dict(loaded.select(*expected_types).dtypes) == expected_types
    assert_rows(
        loaded.select(*expected_types),
        [
            (1, 2.0, "7", None, None),
            (5_000_000_000, None, "X1", None, None),
            (3, 1.5, None, ["x"], None),
            (4, None, "8", [], True),
            (5, None, "Y", None, None),
        ],
    )


def test_ingestion_appends_supported_file_types_and_reports_rejected_inputs(
    lake, drop, caplog
):
    landing_dir = drop(
        {"a.CSV": "id,name,price\n1,pan,2", "b.json": '{"id": 2}', "c.csv.bak": "id\n3"}
    )
    assert ingest_files(lake, landing_dir, "feeds", SCHEMA) == 2
    assert ".bak (1)" in caplog.text
    assert ingest_files(lake, f"{landing_dir}/a.CSV", "feeds", SCHEMA) == 1
    assert (
        ingest_files(
            lake, drop({"d.json": '{"id": 4}'}), "feeds", SCHEMA, only_new=True
        )
        == 1
    )
    with pytest.raises(ValueError, match=r"\.bak"):
        ingest_files(lake, f"{landing_dir}/c.csv.bak", "feeds", SCHEMA)
    with pytest.raises(FileNotFoundError, match="missing.csv"):
        ingest_files(lake, f"{landing_dir}/missing.csv", "feeds", SCHEMA)
    loaded = lake.table("bronze/feeds").read().filter("ingested_at IS NOT NULL")
    assert_rows(
        loaded.select("source_file", "id"),
        [("a.CSV", 1), ("a.CSV", 1), ("b.json", 2), ("d.json", 4)],
    )


def test_inferred_schema_accepts_larger_integers_in_later_files(lake, drop):
    landing_dir = drop({"a.csv": "id\n1", "b.csv": "id\n5000000000"})
    for name in ("a.csv", "b.csv"):
        ingest_files(lake, f"{landing_dir}/{name}", "feeds")
    assert_rows(
        lake.table("bronze/feeds").read().select("id"), [(1,), (5_000_000_000,)]
    )


@pytest.mark.parametrize(
    "contents, rows", [({"cut.json": '{"id": '}, 1), ({"empty.csv": ""}, 0)]
)
def test_inference_handles_malformed_or_empty_files(lake, drop, contents, rows):
    assert ingest_files(lake, drop(contents), "feeds") == rows


def test_country_lookup_loads_from_csv(spark, drop):
    landing_dir = drop(
        {
            "countries.csv": 'country_code,country_name,region\nNA,"Nadir, Republic of",South'
        }
    )
    assert_rows(
        files.read_country_lookup(spark, f"{landing_dir}/countries.csv"),
        [("NA", "Nadir, Republic of", "South")],
    )


@pytest.mark.parametrize("schema", [SCHEMA, None])
def test_hidden_files_are_ingested_with_original_names(lake, drop, schema):
    header = "id,name,price\n"
    landing_dir = drop(
        {
            "_a.csv": f"{header}1,pan,2",
            ".b.JSON": '{"id": 2}',
            ".csv": f"{header}3",
            "_SUCCESS": "",
        }
    )
    assert ingest_files(lake, landing_dir, "feeds", schema) == 3
    assert ingest_files(lake, f"{landing_dir}/_a.csv", "feeds", schema) == 1
    loaded = lake.table("bronze/feeds").read().select("source_file", "id")
    assert_rows(loaded, [("_a.csv", 1), ("_a.csv", 1), (".b.JSON", 2), (".csv", 3)])


def test_malformed_and_non_finite_numbers_parse_as_null(spark, drop):
    prices = {
        "12d": None,
        "NaN": None,
        "Inf": None,
        "0x1p3": None,
        "1e999": None,
        "-.5": -0.5,
        "1E2": 100.0,
    }
    landing_dir = drop(
        {"a.csv": "id,name,price\n" + "".join(f"1,{text},{text}\n" for text in prices)}
    )
    assert_rows(
        files.read_csv(spark, landing_dir, SCHEMA).select("name", "price"),
        list(prices.items()),
    )


def test_inferred_csv_types_fit_all_values(spark, drop):
    lines = [
        "size,share,ok,day,at,,x,x",
        "12d,1,TRUE,2025-06-10,2025-06-10T12:00:00Z,,1,2",
        "13,.5,false,,,,,",
    ]
    assert files.infer_csv(spark, drop({"a.csv": "\n".join(lines)})).dtypes[1:] == [
        *[
            ("size", "string"),
            ("share", "double"),
            ("ok", "boolean"),
            ("day", "date"),
            ("at", "timestamp"),
        ],
        *[("_c5", "string"), ("x_c6", "bigint"), ("x_c7", "bigint")],
    ]
