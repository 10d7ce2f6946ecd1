"""An image collection sampled from small pools of edge-case values. All data, including corrupt data, is synthetic."""

import json
import random

from picturemill.schemas import CATALOG_VARIABLES
from tests.support.pictures import noise, encode_png
from tests.support.tables import make_timestamp

ROOT = "Q477248"
HOST = "http://pictures.example/"
STEMS = [
    "a.b",
    "_DSC1",
    "._hidden",
    "crème",
    "cre\u0300me",
    "a b+c,d",
    "100%",
    "[x]",
    "饼",
    "～",
    "😀",
    "A",
    "a",
]
STEMS += [f"img{number}" for number in range(37)]
TAGS = [
    "doré",
    "dore\u0301",
    "Doré",
    " #doré\t",
    "",
    " ",
    "#",
    "two  words",
    "two\nwords ",
    'say "x"',
    "～",
    "😀",
]
TAGS += [f"tag{number}" for number in range(12)]
COLORS = [
    "#000000",
    "#FFFFFF",
    "#ffffff",
    "#0a141e",
    "#C81E1E",
    "#808080",
    "#1e14c8",
    "#64c832",
    "#323232",
]
BAD_COLORS = [None, "#fff", "#zzzzzz", "#1234567", "#123456\n", "123456"]
NUMBERS = [
    "400",
    "0400",
    "0",
    "14/5",
    "1/0",
    "0/3",
    "1/2/3",
    " 7",
    "7\n",
    "-1",
    "1234567890",
    "٣",
    "",
    "320",
    "1921",
]
DATES = [
    "2019:05:04 10:11:12",
    "2024:03:10 02:30:00",
    "2020:02:29 23:59:59",
    "0001:01:01 00:00:00",
    "1582:10:10 00:00:00",
    "0000:01:01 00:00:00",
    "2019:02:29 10:00:00",
    "2019:05:04 24:00:00",
    "2019:05:04 10:11:60",
    "2019:5:4 10:11:12",
    "2019:05:04 10:11:12\n",
]
URL_NAMES = [
    "x.jpg",
    "x.png",
    "%78.jpg",
    "sub/x.jpg",
    "a+b%20c.jpg?w=1",
    "100%.png",
    "%E9%C3%A9%ED%A0%80%F0%9F.jpg",
]
URL_NAMES += [
    "..%2F..%2Fx.jpg",
    "%2E%2E",
    "",
    "a%5Cb.jpg",
    "nul%00.jpg",
    "%C3%A9" * 123 + ".jpg",
    "y" * 251,
    ".png",
]
URL_NAMES += [
    f"img{number}.{extension}" for number in range(8) for extension in ("png", "gif")
]
COLOR_NAMES = [
    ("black", 0, 0, 0),
    ("ash", 100, 100, 100),
    ("white", 255, 255, 255),
    ("red", 200, 30, 30),
]
COLOR_NAMES += [("cherry", 200, 30, 30), ("it's blue", 30, 20, 200)]


def make_catalog_response(*bindings):
    """Build a catalog response as SPARQL JSON. Each binding maps column names to values."""
    rows = [
        {CATALOG_VARIABLES[name]: {"value": value} for name, value in binding.items()}
        for binding in bindings
    ]
    return json.dumps({"head": {}, "results": {"bindings": rows}})


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)
    return {
        "graph_triples": _make_triples(rng),
        "country_labels": [
            ("C0", "en", "Aland"),
            ("C1", "fr", "Béland"),
            ("C2", "en", "Aland"),
            ("C2", "fr", "Cé"),
        ],
        "catalog_responses": _make_responses(rng),
        "http_responses": _web(rng),
        "image_files": _make_images(rng),
        "sidecar_files": _make_sidecars(rng),
        "tag_entries": _make_event_log(rng, 900, lambda: rng.choice([*TAGS, None])),
        "selections": _make_event_log(
            rng, 1500, lambda: rng.choice([True, True, False, None])
        ),
        "color_names": COLOR_NAMES,
    }


def _sample_fields(rng, fields):
    """Randomly keep about 90% of the fields and set a few of those to null."""
    return {
        key: None if rng.random() < 0.07 else value
        for key, value in fields.items()
        if rng.random() < 0.9
    }


def _make_triples(rng):
    classes = [ROOT, *(f"class{n}" for n in range(14))]
    items = [f"item{n}" for n in range(30)]
    rows = [
        (child, "P279", parent, None) for parent, child in zip(classes, classes[1:11])
    ]
    rows += [
        (ROOT, "P279", "class3", None),
        ("class5", "P279", "class5", None),
        ("class12", "P279", "item0", None),
    ]
    rows += [
        ("class11", "P279", "class13", None),
        ("class9", "P31", "class1", None),
        ("class2", "P279", None, None),
    ]
    for _ in range(50):
        rows.append((rng.choice(items), "P31", rng.choice(classes + items[:6]), None))
        rows.append(
            (
                rng.choice(items + classes),
                "P18",
                rng.choice([None, *(HOST + n for n in URL_NAMES)]),
                None,
            )
        )
        rows.append(
            (
                rng.choice(items + classes),
                "P495",
                rng.choice(["C0", "C1", "C2", "", None]),
                None,
            )
        )
        languages = ["en", "en", "fr"]
        rows.append(
            (
                rng.choice(items + classes),
                "label",
                rng.choice([*TAGS, None]),
                rng.choice(languages),
            )
        )
    return rows + rows[::7]


def _make_responses(rng):
    def make_binding():
        values = {
            "item": rng.choice("pq"),
            "url": HOST + rng.choice(URL_NAMES),
            "country": "C0",
        }
        return _sample_fields(
            rng,
            {
                **values,
                "item_label": rng.choice(TAGS),
                "country_label": rng.choice(TAGS),
            },
        )

    bodies = [
        make_catalog_response(*(make_binding() for _ in range(rng.randrange(14))))
        for _ in range(24)
    ]
    valid_body = make_catalog_response({"url": HOST + "only-in-damaged-answers.jpg"})
    bodies += [
        None,
        "",
        "<html>",
        valid_body[:-2],
        valid_body + "x",
        f"[{valid_body}]",
        "{}",
        '{"results": {"bindings": {}}}',
    ]
    bodies += ['{"results": {"bindings": [null, 3, {"image": null}]}}']
    rows = [
        (response_id, make_timestamp(rng.choice([3, 30, 31, 70])), body)
        for response_id, body in enumerate(bodies)
    ]
    return rows + rows[::5]


def _web(rng):
    redirect_codes = [301, 302, 303, 307, 308]
    rows = [
        (f"{HOST}hop{n}", rng.choice(redirect_codes), f"{HOST}hop{n - 1}", None, None)
        for n in range(1, 32)
    ]
    rows += [
        (f"{HOST}hop0", 200, None, None, encode_png(noise(3, 2))),
        (f"{HOST}loop", 302, f"{HOST}loop", None, None),
    ]
    edge_cases = [
        (302, f"{HOST}{target}", None)
        for target in ("hop0", "hop29", "hop30", "loop", "nowhere")
    ]
    edge_cases += [(301, None, None), (304, f"{HOST}hop0", None), (404, None, b"gone")]
    edge_cases += [(None, None, None), (200, None, None)]
    for index, name in enumerate(URL_NAMES[:-1]):
        is_edge_case = index >= len(URL_NAMES) - 1 - len(edge_cases)
        status, target, body = (
            edge_cases.pop()
            if is_edge_case
            else (200, None, encode_png(noise(2, 1 + index % 3, seed=index)))
        )
        rows.append((HOST + name, status, target, "text/html", body))
    return rows


def _make_images(rng):
    def make_content():
        png_bytes = encode_png(
            noise(rng.randint(1, 4), rng.randint(1, 4), seed=rng.randrange(9))
        )
        return rng.choice(
            [png_bytes] * 12 + [None, b"", b"not a picture", png_bytes[:20]]
        )

    names = [
        stem + suffix
        for stem in STEMS
        for suffix in rng.sample([".png", ".JPG", ".txt"], rng.randint(0, 2))
    ]
    return [
        (name, make_timestamp(rng.randrange(3)), make_content())
        for name in [*names, ".png", "bare", "dot.", "sub/bare.png"]
    ]


def _make_sidecars(rng):
    def make_sidecar():
        settings = ("ExposureTime", "FNumber", "ISOSpeedRatings", "FocalLength")
        dimensions = ("Width", "Length")
        exif = {f"EXIF {key}": rng.choice(NUMBERS) for key in settings}
        exif |= {
            f"EXIF ExifImage{dim}": rng.choice(["320", "321", "1920", "1921", "0"])
            for dim in dimensions
        }
        exif |= {
            "EXIF DateTimeOriginal": rng.choice(DATES),
            "Image DateTime": rng.choice(DATES),
        }
        exif |= {"Image Model": rng.choice(["Cam", "Cam", "Cam ", "CAM", ""])}
        colors = rng.choices(COLORS, k=rng.choice([0, 3, 4, 4, 4, 4, 5])) + rng.sample(
            BAD_COLORS, rng.randrange(2)
        )
        metadata = {
            "originCountry": rng.choice(["Aland", "Aland", "aland", ""]),
            "orientation": rng.choice(
                ["landscape", "landscape", "portrait", "square", "wIDE open", ""]
            ),
            "dominant_colors": rng.sample(colors, len(colors)),
        }
        start = rng.randrange(0, len(TAGS), 6)
        tags = rng.choices(TAGS[start : start + 7], k=rng.randrange(9)) + ["tag0"] * (
            "#C81E1E" in colors
        )
        votes = rng.choice(
            [[*tags, None]]
            + [_sample_fields(rng, {tag: rng.randrange(3) for tag in tags})] * 3
        )
        sections = {
            "exif": _sample_fields(rng, exif),
            "metadata": _sample_fields(rng, metadata),
            "tags": votes,
        }
        return json.dumps(
            _sample_fields(rng, sections), indent=4, ensure_ascii=rng.random() < 0.5
        )

    malformed = [
        None,
        "",
        "{}",
        "[]",
        "null",
        make_sidecar()[:-1],
        make_sidecar() + "}",
        "{} {}",
        "{'tags': {}}",
        '{"tags": 3}',
    ]
    files = {
        f"{stem}.json": make_sidecar() for stem in STEMS if stem not in ("img1", "img2")
    }
    files |= {
        f"{stem}.json": text for stem, text in zip(["img3", *STEMS[-9:]], malformed)
    }
    files |= {
        name: make_sidecar()
        for name in (
            "img1.JSON",
            "img1.json.bak",
            ".json",
            "a\\b.json",
            "z" * 246 + ".json",
        )
    }
    return [(name, make_timestamp(1), text) for name, text in files.items()]


def _make_event_log(rng, n_rows, make_value):
    """Generate tag or selection events with a hot user and image, tied timestamps, exact 30-minute gaps and duplicates."""
    rows = []
    for event_id in rng.sample(range(n_rows), n_rows):
        event_time = make_timestamp(
            rng.choice([0, 5, 59, 60, 69]),
            15 * rng.randrange(12),
            rng.choice([0, 0, 1]),
        )
        user_id = rng.choice(
            [
                None,
                -1,
                -1,
                -1,
                2**40,
                rng.randrange(30),
                rng.randrange(30),
                rng.randrange(200),
            ]
        )
        stem = rng.choice(
            [
                STEMS[0],
                rng.choice(STEMS),
                rng.choice(STEMS),
                rng.choice(["gone", ".gone"]),
            ]
        )
        path = (
            rng.choice(["", "./images/", "old.d/"])
            + stem
            + rng.choice([".png", ".JPG"])
        )
        rows.append((event_id, event_time, user_id, path, make_value()))
    return rows + rows[::9]
