import hashlib
import io
import os
import struct
import warnings
import zipfile
import zlib
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from tests.support import physical_plan, read_rows, sorted_rows, write_tables
from tidemill.plans import uploads
from tidemill.sources.pictures import BOX_COLOUR, load_pillow_annotator
from tidemill.sources.store import FolderStore
from tidemill.streaming.uploads import person_filter_stream


def build_zip(*entries, method=zipfile.ZIP_STORED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def read_zip(data):
    archive = zipfile.ZipFile(io.BytesIO(data))
    return [(info.filename, archive.read(info)) for info in archive.infolist()]


def png(pixels):
    def encode_chunk(chunk_type, data):
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    header = struct.pack(">IIBBBBB", pixels.shape[1], pixels.shape[0], 8, 2, 0, 0, 0)
    image_data = zlib.compress(
        b"".join(b"\0" + scanline.tobytes() for scanline in pixels)
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(b"IHDR", header)
        + encode_chunk(b"IDAT", image_data)
        + encode_chunk(b"IEND", b"")
    )


# The images and the archive corruption are synthetic.
PICTURES = [("фото/same.txt", b"\xff\xd8\xff" + bytes([n])) for n in range(20)]
LATE_EVENING = datetime(2024, 3, 9, 23, 30)
EDGE_CASE_UPLOADS = [
    (
        1,
        LATE_EVENING,
        "a.zip",
        build_zip(
            ("folder/", b""), ("fake.png", b"text"), ("empty.jpg", b""), *PICTURES
        ),
    ),
    (
        2,
        LATE_EVENING,
        "a.zip",
        build_zip(("hurt.png", b"\x89PNG intact"), *PICTURES[:9]).replace(
            b"intact", b"broken"
        ),
    ),
    (3, None, None, None),
    (4, None, "empty.zip", b""),
    (-5, LATE_EVENING, "cut.zip", build_zip(*PICTURES)[:-30]),
    (6, None, "nothing.zip", build_zip()),
    (
        2**62,
        datetime(2024, 3, 10, 2, 30),
        "deflated.zip",
        build_zip(*PICTURES, method=zipfile.ZIP_DEFLATED),
    ),
]


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("uploads"),
        image_uploads=EDGE_CASE_UPLOADS + EDGE_CASE_UPLOADS[:3] * 2,
    )


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def entries(folder):
    """Map each upload id to its ``(entry_no, name, content, status)`` rows, or ``None`` if the archive is unreadable."""
    entries_by_upload = {}
    for upload in read_rows(folder, "image_uploads"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(upload["zip_bytes"]))
        except zipfile.BadZipFile:
            entries_by_upload[upload["upload_id"]] = None
            continue
        rows = entries_by_upload[upload["upload_id"]] = []
        for info in (info for info in archive.infolist() if not info.is_dir()):
            try:
                content = archive.read(info)
                status = (
                    "image"
                    if content.hex().startswith(("89504e47", "ffd8ff"))
                    else "not_image"
                )
            except zipfile.BadZipFile:
                content, status = None, "bad_entry"
            rows.append((len(rows) + 1, info.filename, content, status))
    return dict(sorted(entries_by_upload.items()))


def flat_entries(folder):
    error_rows = [(0, None, None, "bad_archive")]
    return [
        (upload_id, *row)
        for upload_id, rows in entries(folder).items()
        for row in (error_rows if rows is None else rows)
    ]


def boxes(content, status):
    digest = hashlib.sha256(content).digest() if status == "image" else [0]
    corners = [
        (digest[6 * i + 3] / 8, digest[6 * i + 4] / 8) for i in range(digest[0] % 5)
    ]
    return [
        (
            i,
            digest[6 * i + 1] % 3,
            digest[6 * i + 2] / 256,
            x,
            y,
            x + digest[6 * i + 5] / 8,
            y + digest[6 * i + 6] / 8,
        )
        for i, (x, y) in enumerate(corners)
    ]


def person_boxes(content, status):
    return [box for box in boxes(content, status) if box[1] == 0 and box[2] > 0.5]


def kept(rows):
    return [
        (name, content)
        for _, name, content, status in rows or ()
        if person_boxes(content, status)
    ]


def annotations(folder):
    return [
        (
            upload_id,
            entry_no,
            box[0],
            name,
            *map(int, box[3:]),
            f"person {box[2]:.2f}",
            int(box[3]),
            int(box[4]) - 5,
        )
        for upload_id, entry_no, name, content, status in flat_entries(folder)
        for box in person_boxes(content, status)
    ]


def expected_daily_totals(folder):
    upload_dates = {
        row["upload_id"]: row["sent_at"] and row["sent_at"].date()
        for row in read_rows(folder, "image_uploads")
    }
    totals = defaultdict(int)
    for upload_id, rows in entries(folder).items():
        totals[upload_dates[upload_id]] += np.array(
            [1, rows is None, len(rows or ()), len(kept(rows))]
        )
    return sorted(
        ((day, *counts) for day, counts in totals.items()),
        key=lambda row: (row[0] is not None, row[0]),
    )


def assert_outputs(store, root, folder):
    archives = {
        path.name: read_zip(path.read_bytes()) for path in (root / "archives").iterdir()
    }
    assert archives == {
        f"id-{upload_id}.zip": kept(rows)
        for upload_id, rows in entries(folder).items()
        if rows is not None
    }
    assert sorted_rows(store.read("annotations")) == annotations(folder)
    quarantined = sorted_rows(store.read("unreadable"))
    assert [row[:4] for row in quarantined] == [
        (*row[:3], row[4]) for row in flat_entries(folder) if "bad" in row[4]
    ]
    assert all(row[4] for row in quarantined)


def test_archive_entries(spark, folder):
    expected = [
        (
            *key,
            *(
                (None, None)
                if content is None
                else (len(content), hashlib.sha256(content).hexdigest())
            ),
            status,
        )
        for *key, content, status in flat_entries(folder)
    ]
    assert sorted_rows(uploads.archive_entries(spark, folder)) == expected


def test_detections(spark, folder):
    expected = []
    for upload_id, entry_no, _, content, status in flat_entries(folder):
        expected += [
            (upload_id, entry_no, *box, None) for box in boxes(content, status)
        ]
        expected += [(upload_id, entry_no, -1, *[None] * 6, status)] * (
            status != "image"
        )
    assert sorted_rows(uploads.detect_objects(spark, folder)) == expected


def test_annotations(spark, folder):
    assert sorted_rows(uploads.person_annotations(spark, folder)) == annotations(folder)


def test_detector_runs_once_per_image(spark, odd):
    for query in (uploads.detect_objects, uploads.person_annotations):
        assert physical_plan(query(spark, odd)).count("predict(") == 1


def test_captions_and_box_coordinates_with_custom_detector(spark, tmp_path):
    def load_detector():
        return lambda images: [
            [
                (0, confidence, -1.9, 2.9, 3.5, 4.5)
                for confidence in (0.5, 0.625, 0.875, 1.0)
            ]
        ] * len(images)

    folder = write_tables(
        tmp_path, image_uploads=[(1, None, None, build_zip(PICTURES[0]))]
    )
    actual = [
        row[4:]
        for row in sorted_rows(
            uploads.person_annotations(spark, folder, detector=load_detector)
        )
    ]
    assert actual == [
        (-1, 2, 3, 4, f"person {text}", -1, -3) for text in ("0.62", "0.88", "1.00")
    ]


def test_filter_summary(spark, folder):
    expected = [
        (
            (upload_id, "bad_archive", 0, 0, [])
            if rows is None
            else (
                upload_id,
                "ok",
                len(rows),
                sum(row[3] == "image" for row in rows),
                [name for name, _ in kept(rows)],
            )
        )
        for upload_id, rows in entries(folder).items()
    ]
    assert sorted_rows(uploads.person_filter_archives(spark, folder)) == expected


def test_stream_totals(spark, small):
    assert sorted_rows(person_filter_stream(spark, small)) == expected_daily_totals(
        small
    )


def test_custom_annotator_renders_matching_images_and_quarantines_failures(
    spark, tiny, tmp_path
):
    def load_annotator():
        def annotate(content, marks):
            return (
                None
                if content.startswith(b"\x89PNG")
                else " ".join(mark["caption"] for mark in marks).encode()
            )

        return lambda batch: [annotate(**image) for image in batch]

    uploads.person_filter_archives(
        spark, tiny, target=str(tmp_path), painter=load_annotator
    )
    images_by_upload = {
        upload_id: kept(rows)
        for upload_id, rows in entries(tiny).items()
        if rows is not None
    }
    for upload_id, images in images_by_upload.items():
        captions = (
            (
                name,
                [f"person {box[2]:.2f}" for box in person_boxes(data, "image")],
                data,
            )
            for name, data in images
        )
        expected = [
            (name, " ".join(texts).encode())
            for name, texts, data in captions
            if data[0] == 0xFF
        ]
        assert (
            read_zip((tmp_path / "archives" / f"id-{upload_id}.zip").read_bytes())
            == expected
        )
    num_undecodable = (
        FolderStore(spark, str(tmp_path))
        .read("unreadable")
        .where("status = 'image'")
        .count()
    )
    assert (
        num_undecodable
        == sum(
            data[0] == 0x89
            for images in images_by_upload.values()
            for _, data in images
        )
        > 0
    )


def test_pillow_annotator_draws_bounding_box():
    pil_image = pytest.importorskip("PIL.Image")
    annotation = {
        "x1": 20,
        "y1": 30,
        "x2": 50,
        "y2": 44,
        "caption": "person 0.90",
        "anchor_x": 20,
        "anchor_y": 25,
    }
    contents = png(np.zeros((48, 70, 3), np.uint8)), PICTURES[0][1]
    jpeg, corrupt_result = load_pillow_annotator()(
        [{"content": content, "marks": [annotation]} for content in contents]
    )
    pixels = np.asarray(pil_image.open(io.BytesIO(jpeg)))
    assert (
        corrupt_result is None
        and pixels.shape == (48, 70, 3)
        and pixels[44, 35].argmax() == np.argmax(BOX_COLOUR)
    )
