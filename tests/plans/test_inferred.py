from datetime import datetime

from martwright.plans.epidemic import inferred
from tests.support import assert_rows_equal


def test_load_folder_infers_schema_and_is_idempotent(warehouse, tmp_path):
    # Synthetic files, with deliberately malformed lines.
    valid_lines = [f"{n},{n}.5,2020-06-01T00:00:0{n},x," for n in range(9)]
    files = {
        "06-01-2020.csv": ['bad"header', "", "1,2", '"open,,,,'],
        "06-02-2020.csv": ["\ufeffId,Rate %,When,Id,", *valid_lines, "many,1,,,"],
        "09-01-2020.csv": ["", "1"],
        "notes.txt": ["a", "b"],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines) + "\n")
    for _ in range(2):
        warehouse.apply(inferred.load_folder, str(tmp_path / "in"))

    summer_df = warehouse.read(inferred.get_season_table_name("summer2020"))
    names, types = zip(*summer_df.dtypes)
    assert names == ("id", "rate__", "when", "id_4", "_5")
    assert types == ("bigint", "double", "timestamp_ntz", "string", "string")
    assert_rows_equal(
        summer_df,
        [(n, n + 0.5, datetime(2020, 6, 1, 0, 0, n), "x", None) for n in range(9)],
    )
    reasons = [
        reason
        for [reason] in warehouse.read(inferred.REJECTED_LINES)
        .select("reason")
        .collect()
    ]
    assert sorted(reasons) == [
        "bad_quotes",
        "empty",
        "misfit",
        "no_header",
        "too_short",
    ]
    assert inferred.get_season_table_name("fall2020") not in warehouse.tables()
