"""Tests for waybill and payment file parsing. Inputs are synthetic and often deliberately malformed."""

from datetime import date
from decimal import Decimal
from xml.etree import ElementTree

import pytest

from fareloom.sources.payments import parse_payments
from fareloom.sources.tables import PAYMENT_FILES
from fareloom.sources.waybills import parse_waybills, parse_valid_waybills
from tests.odd_fleet import make_landing_file_row, waybill_xml
from tests.support import at, bag, make_df

SAMPLE_WAYBILL = waybill_xml("W1", "P1", "L1", at("08:00"), at("12:00"))


def make_files_df(spark, *bodies):
    files = (
        make_landing_file_row(f"{n:04}", at("00:00"), body)
        for n, body in enumerate(bodies)
    )
    return make_df(spark, PAYMENT_FILES.schema, files)


def is_well_formed(body):
    try:
        ElementTree.fromstring(body)
    except ElementTree.ParseError:
        return False
    return True


def test_whole_file_is_rejected_iff_xml_is_malformed(spark):
    valid_xml = f'<?xml version="1.0"?>\r\n<export>{SAMPLE_WAYBILL}</export>\n<!-- </end> --><?done?>\n'
    bodies = [valid_xml[:length] for length in range(len(valid_xml) + 1)]
    bodies += [
        f"<a>{SAMPLE_WAYBILL}</a>{suffix}"
        for suffix in ("x", "<a/>", "<a></a>", "</a>", "<!--a-->x<!--b-->")
    ]
    bodies += [
        f"<a>{SAMPLE_WAYBILL}</a><!-- a -- b -->",
        f"<a>{SAMPLE_WAYBILL}</a><?xml version='1.0'?>",
    ]
    bodies += [
        "<a/>",
        "<a b='>' /> ",
        "<a/>x/>",
        "<a/><a/>",
        "<!DOCTYPE a><a/>",
        "\N{BOM}<a/>",
    ]
    bodies += [
        f"<a>{SAMPLE_WAYBILL}</b>",
        f"<a>&nbsp;{SAMPLE_WAYBILL}</a>",
        f"<a>& {SAMPLE_WAYBILL}</a>",
        f" {valid_xml}",
        "text",
    ]
    bodies += [
        f"<a><b>{SAMPLE_WAYBILL}</a></b>",
        f"<a><end_of_file/>{SAMPLE_WAYBILL}</a>x",
        f"<a>{SAMPLE_WAYBILL}</a\n>",
    ]
    rejected = (
        parse_waybills(make_files_df(spark, *bodies))
        .filter("reason IS NOT NULL")
        .collect()
    )
    assert {(row.position, row.reason) for row in rejected} == {(0, "malformed_xml")}
    assert {bodies[int(row.file_name)] for row in rejected} == {
        body for body in bodies if not is_well_formed(body)
    }


def test_uses_first_car_and_last_driver_and_period_elements(spark):
    body = """<any><note><waybill number="nested"/></note>
      <waybill issuedt=' 2024-03-04 07:30:00' number='&#160;W&#49; '>
        <model><car>inner</car></model><car> P<!-- comment -->1 </car><car>P2</car>
        <driver><name>Old</name><license>L0</license></driver>
        <period><start>never</start></period>
        <driver><name><![CDATA[O'Ash]]> &amp; Co</name><license> </license></driver>
        <period><stop>2024-03-04 06:00:00</stop><start>2024-03-04 08:00:00</start></period>
      </waybill></any>"""
    (waybill,) = parse_valid_waybills(make_files_df(spark, body)).collect()
    assert waybill[1:7] == (1, "W1", at("07:30"), "P1", "O'Ash & Co", None)
    assert waybill[7:] == (at("08:00"), at("06:00"), date(2024, 3, 4))


OTHER_DRIVER = "<Driver><name>X</name><license>L9</license></Driver>"
EQUIVALENT_WAYBILLS = {
    "element in a plate": SAMPLE_WAYBILL.replace("P1", "P<note>n</note>1"),
    "element in a name": SAMPLE_WAYBILL.replace("</name>", "<note>n</note></name>"),
    "car in capitals": SAMPLE_WAYBILL.replace("<car>", "<CAR>Z</CAR><car>"),
    "driver in capitals": SAMPLE_WAYBILL.replace(
        "</driver>", f"</driver>{OTHER_DRIVER}"
    ),
    "attribute in capitals": SAMPLE_WAYBILL.replace("issuedt", "NUMBER='Z' issuedt"),
    "waybill in capitals": SAMPLE_WAYBILL.replace("waybill", "Waybill")
    + SAMPLE_WAYBILL,
    "declared entity": SAMPLE_WAYBILL.replace("P1", "&plate;"),
}


@pytest.mark.parametrize("case", EQUIVALENT_WAYBILLS)
def test_ignores_unknown_elements_and_expands_declared_entities(spark, case):
    body = f'<!DOCTYPE w [<!ENTITY plate "P1">]><w>{EQUIVALENT_WAYBILLS[case]}</w>'
    (waybill,) = parse_waybills(make_files_df(spark, body)).collect()
    assert waybill[1:9] == (
        1,
        "W1",
        at("08:00"),
        "P1",
        "N & N",
        "L1",
        at("08:00"),
        at("12:00"),
    )


def test_rejects_xxe_and_entity_expansion_attacks(spark, tmp_path):
    (tmp_path / "secret").write_text("made-up secret")
    external_entity = f'<!ENTITY e9 SYSTEM "{(tmp_path / "secret").as_uri()}">'
    xml_bomb = '<!ENTITY e0 "ha">' + "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 20}">' for n in range(9)
    )
    waybill = SAMPLE_WAYBILL.replace("P1", "&e9;")
    bodies = (
        f"<!DOCTYPE w [{entities}]><w>{waybill}</w>"
        for entities in (external_entity, xml_bomb)
    )
    parsed = parse_waybills(make_files_df(spark, *bodies)).select(
        "car_plate_num", "reason"
    )
    assert parsed.collect() == [(None, "malformed_xml")] * 2


def test_waybills_report_first_validation_error_and_position(spark):
    expected_reasons = {
        "<waybill/>": "no_number",
        SAMPLE_WAYBILL: None,
        SAMPLE_WAYBILL.replace("<car>", "<car/><car>"): "no_car",
        waybill_xml("W", "P", "L", "bad", "bad", issued="04.03.2024"): "bad_issue_time",
        waybill_xml("W", "P", "L", at("08:00"), "2024-02-30 08:00:00"): "bad_period",
        SAMPLE_WAYBILL.replace("</waybill>", "<period/></waybill>"): "bad_period",
        SAMPLE_WAYBILL.replace("</waybill>", "<driver/></waybill>"): None,
    }
    parsed = parse_waybills(
        make_files_df(spark, f"<w>{''.join(expected_reasons)}</w>", "<w></w>")
    )
    assert bag(parsed.select("position", "reason")) == bag(
        enumerate(expected_reasons.values(), start=1)
    )


def test_payments_report_first_validation_error_and_line_number(spark):
    paid_at = "2024-03-04 10:00:00"
    expected_reasons = {
        f"{paid_at}\t0001\t310": None,
        " \t\N{NO-BREAK SPACE}\r": "skipped",
        f' {paid_at} \t"00 02"\t-0.5\r': None,
        f"{paid_at}\t0001": "field_count",
        f"{paid_at}\t0001\t1\t": "field_count",
        "date\tcard\tamount\r\r": "bad_time",
        f"{paid_at}\t \tx": "no_card",
        **{
            f"{paid_at}\t1\t{amount}": "bad_amount"
            for amount in ("1,5", "1.", "1.234", "+1", "١", "1" * 11, "")
        },
    }
    parsed = (
        parse_payments(make_files_df(spark, "\n".join(expected_reasons), ""))
        .orderBy("line_num")
        .collect()
    )
    assert [(row.line_num, row.reason) for row in parsed] == [
        (line_num, reason)
        for line_num, reason in enumerate(expected_reasons.values(), 1)
        if reason != "skipped"
    ]
    assert [
        (row.card_num, row.transaction_amt, row.transaction_dt) for row in parsed[:2]
    ] == [
        ("0001", 310, at("10:00")),
        ('"00 02"', Decimal("-0.5"), at("10:00")),
    ]
    assert parsed[4].raw_line == "date\tcard\tamount\r"
