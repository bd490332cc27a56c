from martwright.plans.census import sections
from tests.support import assert_rows_equal, frame


def create_census_profiles_df(spark, **lines_by_area):
    rows = [
        dict(
            area=area, profile="social", line_no=line_no, label=label, estimate=estimate
        )
        for area, lines in lines_by_area.items()
        for line_no, (label, estimate) in enumerate(lines)
    ]
    return frame(spark, "census_profiles", rows)


def test_split_sections_writes_wide_tables_and_replaces_them_on_rerun(spark, warehouse):
    north_lines = [
        ("  Stray", "1"),
        ("AGE", None),
        ("  Area", None),
        ("    Old", "2"),
        ("  Area", "3"),
    ]
    north_lines += [("Age", None), (" %", "4")]
    south_lines = [("AGE", None), ("  area", "5.5"), ("EMPTY", None)]
    counts = warehouse.apply(
        sections.split_sections,
        create_census_profiles_df(spark, north=north_lines, south=south_lines),
    )
    assert counts == {"sections": 2, "fields": 4}
    fields = ["Area", "Area > Old", "area"]
    assert_rows_equal(
        sections.read_sections(warehouse).drop("profile"),
        [
            ("AGE", "north", fields, [None, 2, None]),
            ("AGE", "south", fields, [None, None, 5.5]),
            ("Age", "north", ["%"], [4]),
        ],
    )
    layout_row = (
        warehouse.read(sections.SECTION_LAYOUT).where("field = 'Area > Old'").first()
    )
    assert_rows_equal(
        warehouse.read(layout_row.table_name).select("area", layout_row.column_name),
        [("north", 2), ("south", None)],
    )

    warehouse.apply(sections.split_sections, create_census_profiles_df(spark))
    assert (
        set(warehouse.tables()) == {sections.SECTION_LAYOUT}
        and sections.read_sections(warehouse).isEmpty()
    )
