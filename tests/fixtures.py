"""Small hand-written inputs shared by the edge-case tests.

All names, links and companies are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from leadloom.sources.schemas import POST_LINKS, REACTIONS, STORED_COMPANIES, STORED_CONTACTS, STORED_POSTS

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)

# (row_no, name, profileLink, companyName, companyUrl, followersCount, postUrl)
REACTION_ROWS = [
    (0, "Ada Quill", "u/ada", None, None, None, "p/1"),
    (1, "Ada Quill", "u/ada", None, None, None, "p/2"),
    (2, "Acme", "c/acme", "Acme, Inc.", "c/acme", "1,059 followers", "p/1"),
    (3, "Acme", "c/acme", "Acme, Inc.", "c/acme", "1,060 followers", "p/2"),
    (4, "Acme EU", "c/acme-eu", "ACME Inc", "c/acme-eu", "7 followers", "p/8"),
    (5, "Bolt", "c/bolt", "Bolt & Co", "c/bolt", None, "p/1"),
    (6, "Solo", "u/solo", None, None, None, "p/9"),
    (7, "Bo Reed, PhD", "u/bo", None, None, None, "p/3"),
    (8, None, None, None, None, None, "p/2"),
    (9, "Nil Two", None, None, None, None, "p/2"),
    (10, "Acme", "c/acme?x", "Acme, Inc.", "c/acme", "1,061 followers", "p/1"),
]

LINK_ROWS = [
    (0, "link", "post", "id"),
    (1, "p/1", "Launch", "1"),
    (2, "p/2", "Summit", "2"),
    (3, "p/3", "Repost", "3"),
    (4, "p/3", "Repost again", "4"),
]


def reactions(spark, rows=REACTION_ROWS, export_no: int = 1):
    data = [
        (export_no, r, T0, T0, "1000", name, "Role", link, "2nd", cname, curl, followers, "LIKE", post)
        for r, name, link, cname, curl, followers, post in rows
    ]
    return spark.createDataFrame(data, REACTIONS)


def links(spark, rows=LINK_ROWS):
    return spark.createDataFrame(rows, POST_LINKS)


def stored(spark):
    contacts = spark.createDataFrame(
        [("1000", "Ada Quill", "Role", "u/ada", "2nd", None, "1", "LIKE", "LinkedIn", None),
         ("1000", None, None, None, "2nd", None, None, "LIKE", "LinkedIn", None)],
        STORED_CONTACTS,
    )
    companies = spark.createDataFrame([("acmeinc", "Acme, Inc.", "c/acme", "1,059 followers")], STORED_COMPANIES)
    posts = spark.createDataFrame([("p/1", "LinkedIn", "1", "Launch")], STORED_POSTS)
    return {"contacts": contacts, "companies": companies, "posts": posts}
