"""Damaged profile images against a plain reader of the format."""

from __future__ import annotations

import base64
import re
from collections import Counter

import pytest

from orderlens import catalog
from orderlens.sources import tables

SPACE = rb"(?:[ \t\r\n\x0b\x0c]|#[^\r\n]*)+"


def counts(data: str):
    """Magic word, values needed and values found, or nothing if the image can't be read."""
    try:
        raw = base64.b64decode(re.sub(r"[\r\n]", "", data), validate=True)
    except ValueError:
        return None
    magic, at, numbers = raw[:2], 2, []
    if not re.fullmatch(rb"P[1-6]", magic):
        return None
    for _ in range(2 if magic in (b"P1", b"P4") else 3):
        m = re.compile(SPACE + rb"(\d+)(?=[ \t\r\n\x0b\x0c#]|\Z)").match(raw, at)
        if not m:
            return None
        numbers.append(int(m[1]))
        at = m.end()
    width, height, *most = numbers
    if max(width, height) > 10**9:
        return None
    pixels = raw[at + 1 :]
    if magic == b"P1":
        found = len(re.findall(rb"[01]", pixels))
    elif magic in (b"P2", b"P3"):
        found = len(re.findall(rb"\d+", pixels))
    else:
        found = len(pixels) // (2 if most and most[0] > 255 else 1)
    needed = height * -(-width // 8) if magic == b"P4" else width * height * (3 if magic in (b"P3", b"P6") else 1)
    return magic.decode(), needed, found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_damaged_images_of_profiles(spark, request, folder):
    folder = request.getfixturevalue(folder)
    want = Counter()
    for r in tables.profiles(spark, folder).filter("image.data is not null").collect():
        found = counts(r.image.data)
        if found is None or found[2] < found[1]:
            want[r.firstName, r.lastName, "truncated" if found else "unreadable", *(found or (None,) * 3)] += 1
    assert want and Counter(map(tuple, catalog.profile_damaged_images(spark, folder).collect())) == want


def colours(data: str):
    """Width, height and colour bytes of an undamaged image, pixel by pixel."""
    found = counts(data)
    if not found or found[2] < found[1]:
        return None
    magic, raw = found[0], base64.b64decode(re.sub(r"[\r\n]", "", data))
    header = re.match(rb"P\d(?:" + SPACE + rb"\d+){%d}" % (2 if magic in ("P1", "P4") else 3), raw)
    width, height, *most = map(int, re.findall(rb"\d+", re.sub(rb"#[^\r\n]*", b" ", header[0][2:])))
    most = most[0] if most else 1
    pixels = raw[header.end() + 1 :]
    if not width or not height or not 0 < most < 65536:
        return None

    def value(at: int) -> int:
        if magic == "P4":
            row, column = divmod(at, width)
            return 1 - (pixels[row * -(-width // 8) + column // 8] >> (7 - column % 8) & 1)
        if magic == "P1":
            return 1 - int(texts[at])
        if magic in ("P2", "P3"):
            return int(texts[at])
        return int.from_bytes(pixels[2 * at : 2 * at + 2]) if most > 255 else pixels[at]

    texts = re.findall(rb"[01]" if magic == "P1" else rb"\d+", pixels)
    scaled = [(2 * 255 * min(value(at), most) + most) // (2 * most) for at in range(width * height * (3 if magic in ("P3", "P6") else 1))]
    return width, height, bytes(scaled if magic in ("P3", "P6") else [v for v in scaled for _ in range(3)])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_converted_images_of_profiles(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = tables.profiles(spark, folder).filter("image.data is not null").collect()
    want = Counter((r.firstName, r.lastName, *c) for r in rows if (c := colours(r.image.data)))
    got = Counter((r.firstName, r.lastName, r.width, r.height, bytes(r.rgb)) for r in catalog.profile_images_converted(spark, folder).collect())
    assert want and got == want
