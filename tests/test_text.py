"""Tokenizing rules, the dynamic-schema table function and text jobs."""

import pytest
from rillet.functions.udtf import parse_schema_literal

CASES = [("a b  ", ["a", "b"]), (" a  b", ["", "a", "", "b"]), ("", [""]), ("  ", []),
         (None, None), ("x\ty", ["x\ty"])]


def test_schema_literal():
    s = parse_schema_literal(" newWord STRING , newLength Integer,d DATE,t datetime,x whatever")
    assert [(f.name, f.dataType.simpleString()) for f in s.fields] == [
        ("newWord", "string"), ("newLength", "int"), ("d", "date"), ("t", "timestamp"), ("x", "string")]
