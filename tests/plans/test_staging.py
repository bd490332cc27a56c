from martwright.operators.parsing import infer_csv_schemas
from tests.support import assert_rows_equal, frame

# All report lines in this module are synthetic, and some are intentionally malformed.
VALID_CSV_LINE = '48453,Travis,Texas,US,2020-06-02 02:33:08,30.5,-97.5,10,1,"2",-7,"Travis, ""TX"", US",1e2,'
VALID_ROW_VALUES = (
    48453,
    "Travis",
    "Texas",
    "US",
    "2020-06-02 02:33:08",
    30.5,
    -97.5,
    10,
    1,
    2,
    -7,
)
VALID_ROW_VALUES += ('Travis, "TX", US', 100.0, None)


def test_schema_inference_picks_narrowest_type_and_skips_malformed_lines(spark):
    lines_by_file = {
        "a.csv": [
            '\N{BYTE ORDER MARK}"A, b",Big,When,Mixed,',
            f"1,{2**63},2020-02-29T10:00:00,1,",
            "-2,3,2020-03-01 10:00:00,2020-03-01 10:00:00",
            "3",
            "too,wide,a,line,to,count",
            'badly "quoted',
        ],
        "no-rows.csv": ["Only"],
        "bad-header.csv": ['"open', "1"],
        "empty-header.csv": ["\N{BYTE ORDER MARK}", "1"],
    }
    rows = [
        (file_name, line_no, line)
        for file_name in lines_by_file
        for line_no, line in enumerate(lines_by_file[file_name], start=1)
    ]
    assert_rows_equal(
        infer_csv_schemas(
            frame(spark, "report_lines", [*rows, ("no-header.csv", 2, "1")])
        ),
        [
            ("a.csv", 1, "a__b", "bigint", 3),
            ("a.csv", 2, "big", "double", 2),
            ("a.csv", 3, "when", "timestamp", 2),
            ("a.csv", 4, "mixed", "string", 2),
            ("a.csv", 5, "", "string", 0),
            ("no-rows.csv", 1, "only", "string", 0),
        ],
    )
