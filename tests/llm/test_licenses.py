from sellerflow.llm.licenses import TEXTS, scan

# Files made up for these tests.
FILES = [
    ("a/LICENSE", "Released under the MIT License.\nCopyright somebody"),
    ("a/b/c/x.py", "print(1)\n" * 50),
    ("a/b/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
    ("a/b2/x.py", None), ("a/b2/y.py", ""),
    ("a/b/own.py", "# Licensed under CC BY-NC 4.0.\ncode"),
    ("a/b/c/long.py", "// the under license is this work\n// " + "word " * 20000 + "\n// licensed under the apache license, version 2.0\ncode"),
    ("other/book.txt", "It was a dark night.\nReleased under the MIT License\nstood on the door.\nSPDX-License-Identifier: MIT\n"),
    ("other/x.py", "the license of a bus driver was lost in version two of this work"),
    ("top.py", "x"), (None, "x"), ("a/b2/x.py", None),
]


def test_nearest_licence(spark):
    rows = scan(spark.createDataFrame([(*row, "y") for row in FILES], "path string, text string, license string")).collect()
    assert len(rows) == len(FILES)
    assert {r.path: (r.license, r.source) for r in rows} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("GPL-3.0", "a/b/COPYING.txt"), "a/b/COPYING.txt": ("GPL-3.0", "a/b/COPYING.txt"),
        "a/b2/x.py": ("MIT", "a/LICENSE"), "a/b2/y.py": ("MIT", "a/LICENSE"), "a/b/own.py": ("CC-BY-NC-4.0", "a/b/own.py"),
        "a/b/c/long.py": ("Apache-2.0", "a/b/c/long.py"), "other/x.py": (None, None), "other/book.txt": (None, None), "top.py": (None, None), None: (None, None)}


def test_a_licence_at_the_top_covers_everything_and_empty_table(spark):
    frame = spark.createDataFrame([("LICENSE", "MIT License"), ("x", "y"), ("a/b/c", "y")], "path string, text string")
    assert {r.license for r in scan(frame).collect()} == {"MIT"}
    assert scan(frame.limit(0)).count() == 0


def test_common_words_weigh_little_however_many_files_there_are(spark):
    common = spark.range(300).selectExpr("concat('src/', id) as path", "'this file was made available, licensed or not, under the license' as text")
    header = spark.createDataFrame([("x/a.py", "# This file was made available under the MIT License.")], "path string, text string")
    assert [r.license for r in scan(common.union(header)).where("path = 'x/a.py'").collect()] == ["MIT"]


def test_whole_licences_and_standard_headers(spark):
    text = lambda name: (TEXTS / f"{name}.txt").read_text()
    commented = lambda name, sign: "".join(f"{sign} {line}\n" for line in text(name).splitlines())
    untitled = text("MIT")[text("MIT").index("Permission"):]
    rows = [
        ("a/LICENSE", "Copyright 2020 somebody\n\n" + untitled, "MIT"), ("a/b/x.py", "x = 1", "MIT"), ("b/COPYING", text("GPL-3.0"), "GPL-3.0"),
        ("c/LICENSE", text("BSD-3-Clause").replace("University", "Company"), "BSD-3-Clause"), ("d/LICENSE.md", text("BSD-2-Clause"), "BSD-2-Clause"),
        ("e/x.c", "/*\n * Reads files.\n *\n" + commented("GPL-2.0.header", " *") + " */\nint x;", "GPL-2.0"),
        ("e/x.py", "#!/usr/bin/python\n" + commented("LGPL-3.0.header", "#") + "x = 1", "LGPL-3.0"),
        ("e/y.c", "// SPDX-License-Identifier: MIT\nint y;", "MIT"), ("e/z.c", "/* SPDX-License-Identifier: GPL-2.0-or-later OR MIT */", "GPL-2.0 OR MIT"),
        ("f/NOTICE", "The bus of the driver is late, and you may have to walk to the end of this road if it is not there in time.", None),
        ("g/x.py", "# Walks to the end of the road, and back if the bus is not there.\nx = 1", None),
    ]
    found = {r.path: r.license for r in scan(spark.createDataFrame([row[:2] for row in rows], "path string, text string")).collect()}
    assert found == {path: license for path, _, license in rows}
