"""Malformed messages and dump entries, and staged messages that arrive late; all rows are made up."""

import pytest

from cratedigger.functions.messages import decode_messages
from cratedigger.functions.release_xml import flat_release_columns, parse_entries

GOOD = '{"0":"abc","1":[1]}'


@pytest.mark.parametrize("value, valid", [
    (GOOD, True), (' { "1" : [] , "0" : "x", "op": 1 } ', True), (GOOD + " trailing", False), (GOOD + "}", False), (GOOD + GOOD, False),
    (GOOD + "]", False), (GOOD + "],[" + GOOD, False), ('{"0":"abc\\u0085","1":[1]}', False), ('{"0":"abc\\u2028","1":[1]}', False)])
def test_messages(spark, value, valid):
    assert decode_messages(spark.createDataFrame([(value,)], "value string")).first().is_valid is valid


ENTRY = '<release id="5"><title>T</title><artists><artist><name>A</name><name>B</name></artist></artists><artists><artist><name>C</name></artist></artists></release>'


@pytest.mark.parametrize("xml, valid", [
    (ENTRY, True), ('<release id="5"/>', True), (ENTRY + ENTRY, False), (ENTRY + "</release>", False), (ENTRY + "junk</release>", False),
    (ENTRY + "<x/>", False), ("junk" + ENTRY, False), (ENTRY[:-4], False)])
def test_dump_entries(spark, xml, valid):
    row = parse_entries(spark.createDataFrame([(xml,)], "release_xml string")).select("well_formed", *flat_release_columns()).first()
    assert row.well_formed is valid
    if xml == ENTRY:
        assert row.artist == "A; B; C"
