"""Parser for waybill XML files. Each waybill records the driver, car and period of one shift."""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fareloom.functions.text import trim_white_space
from fareloom.functions.times import parse_strict_timestamp
from fareloom.operators.layout import with_pushdown_barrier, ensure_parallelism

# Schema of the root element's children. Names prefixed with @ are attributes. Any child may repeat,
# and timestamps stay strings until validated, so that one bad waybill can't fail the whole file.
WAYBILL_FILE_SCHEMA = """
    waybill ARRAY<STRUCT<
        `@number`: STRING,
        `@issuedt`: STRING,
        car: ARRAY<STRING>,
        driver: ARRAY<STRUCT<name: ARRAY<STRING>, license: ARRAY<STRING>>>,
        period: ARRAY<STRUCT<start: ARRAY<STRING>, stop: ARRAY<STRING>>>
    >>
"""

WAYBILL_COLUMNS = (
    "file_name",
    "position",
    "waybill_num",
    "issue_dt",
    "car_plate_num",
    "driver_name",
    "driver_license_num",
    "work_start_dt",
    "work_end_dt",
    "load_date",
)

# SQL expressions that extract each field from a parsed waybill element.
_STRING_FIELDS = {
    "waybill_num": "sheet.`@number`",
    "car_plate_num": "get(sheet.car, 0)",
    "driver_name": "get(try_element_at(sheet.driver, -1).name, 0)",
    "driver_license_num": "get(try_element_at(sheet.driver, -1).license, 0)",
}
_TIMESTAMP_FIELDS = {
    "issue_dt": "sheet.`@issuedt`",
    "work_start_dt": "get(try_element_at(sheet.period, -1).start, 0)",
    "work_end_dt": "get(try_element_at(sheet.period, -1).stop, 0)",
}


def _from_strict_xml(xml_expr: str, schema: str) -> Column:
    """Parse an XML document's root element into a ``schema`` struct, or null if it is malformed.

    ``from_xml`` is unsuitable: it matches names case-insensitively, treats markup inside a value as
    text, doesn't support declared entities and ignores content after the root. This parser matches
    names exactly, ignores elements outside the schema at any depth, and expands only entities
    declared in the document itself.
    """
    root_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(root_type)

    def make_element_parser(data_type: pa.DataType):
        if not pa.types.is_struct(data_type):
            return lambda leaf: "".join(
                [leaf.text or "", *(child.tail or "" for child in leaf)]
            )
        field_parsers = [make_field_parser(field) for field in data_type]
        return lambda element: tuple([parse(element) for parse in field_parsers])

    def make_field_parser(field: pa.Field):
        name = field.name
        if name.startswith("@"):
            return lambda element: element.get(name[1:])
        parse = make_element_parser(field.type.value_type)
        return lambda element: [parse(child) for child in element.findall(name)]

    @F.arrow_udf(root_type)
    def from_strict_xml(bodies: pa.Array) -> pa.Array:
        parse, roots = make_element_parser(arrow_type), []
        for body in bodies.to_pylist():
            try:
                roots.append(parse(ElementTree.fromstring(body)))
            except ElementTree.ParseError:
                roots.append(None)
        return pa.array(roots, arrow_type)

    return from_strict_xml(F.expr(f"make_valid_utf8(nvl({xml_expr}, ''))"))


def parse_waybills(files: DataFrame) -> DataFrame:
    """Parse files into one row per waybill, plus one row at position 0 per malformed XML file.

    If elements repeat, the first ``car``, last ``driver`` and last ``period`` are used. ``reason``
    is null for a valid waybill; otherwise it names the first failed check. ``load_date`` is the day
    the file landed.
    """
    documents = ensure_parallelism(
        files.select("file_name", "modified_at", "body")
    ).select(
        "file_name",
        "modified_at",
        _from_strict_xml("body", WAYBILL_FILE_SCHEMA).alias("document"),
    )
    raw_waybills = (
        documents.selectExpr("*", "document IS NOT NULL AS well_formed")
        .selectExpr(
            "* EXCEPT (document)",
            "posexplode_outer(document.waybill) AS (place, sheet)",
        )
        .where("place IS NOT NULL OR NOT well_formed")
        .selectExpr(
            "*",
            *(
                f"{path} AS raw_{name}"
                for name, path in (_STRING_FIELDS | _TIMESTAMP_FIELDS).items()
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{trim_white_space(f'raw_{name}')} AS text_{name}"
                for name in _STRING_FIELDS | _TIMESTAMP_FIELDS
            ),
        )
    )
    typed_waybills = with_pushdown_barrier(
        raw_waybills,
        **{name: f"nullif(text_{name}, '')" for name in _STRING_FIELDS},
        **{name: parse_strict_timestamp(f"text_{name}") for name in _TIMESTAMP_FIELDS},
    )
    return typed_waybills.selectExpr(
        "*",
        "coalesce(place + 1L, 0) AS position",
        "to_date(modified_at) AS load_date",
        """CASE WHEN NOT well_formed THEN 'malformed_xml'
                WHEN waybill_num IS NULL THEN 'no_number'
                WHEN car_plate_num IS NULL THEN 'no_car'
                WHEN issue_dt IS NULL THEN 'bad_issue_time'
                WHEN work_start_dt IS NULL OR work_end_dt IS NULL THEN 'bad_period'
           END AS reason""",
    ).select(*WAYBILL_COLUMNS, "modified_at", "reason")


def parse_valid_waybills(files: DataFrame) -> DataFrame:
    """Return the valid waybills in ``files`` as flattened, typed rows."""
    return parse_waybills(files).where("reason IS NULL").select(*WAYBILL_COLUMNS)
