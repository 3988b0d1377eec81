"""Generate a random fleet of edge cases: near misses, boundary values, nulls and duplicates.

All data is synthetic, including the passwords, cookies and malformed headers.
"""

from datetime import timedelta
from itertools import count
from random import Random

from fleetwarden.functions.times import DAY
from fleetwarden.operators.audit.requests import DEFAULT_PATHS
from tests.support import NOW, ROOT

MICROSECOND = timedelta(microseconds=1)

SERVERS = [
    ("web", "linux", ROOT, "/dumps"),
    ("Web/ü=1 [b]", "bsd", ROOT, "/dumps"),
    ("win", "windows", "C:/vhosts", "C:/Panel (x86)/dumps"),
    ("system-only", "linux", "/backup/www", "/dumps"),
    ("win-system-only", "windows", ROOT, "/dumps"),
    ("", "linux", "/srv", "/dumps"),
]
UNKNOWN_SERVER = ("stranger", "linux", ROOT, "/dumps")
IDLE_SERVER = ("idle", "linux", ROOT, "/dumps")

THREATS = {
    "slug": ["bad-slider", "bad.faq", "bad-slider", "never-installed"],
    "signature": ["fetch_it", "c2.evil.invalid", "a+b (x)", "fetch_it"],
    "c2_domain": ["evil.invalid", "worse.invalid"],
    "other": ["index"],
}

CODE_SNIPPETS = [
    "echo 'hi';",
    "get('https://c2.evil.invalid/x', 'HTTP://Relay-1.example');",
    "get('http://relay-1.example', 'https://relay-2.example.');",
    "get('https://relay-2.example.', 'https://far.example:8/');",
    "https://notevil.invalid https://alone.example",
    "EVIL.INVALID evilxinvalid",
    "c2-evil\rinvalid",
    "c2\nevil.invali",
    "fetch_it(); a+b (x)",
    "aab x",
    "Smart\nContract",
    "SMART😀contract",
    "ſmart contract",
    "ETH_CALL",
    "wpos-analytics",
    "require 'wp-settings.php'; wpos_analytics_anl();",
    "require 'wp-settings.php';\r worse.invalid",
    "Plugin Wpos Analytics Data Starts",
    "",
    "\r",
]
PLUGINS = ["bad-slider", "bad.faq", "badxfaq", "Bad-slider", "x/bad.faq"]
VERSIONS = [
    "2.6.9",
    "2.6.9.1",
    "\t2.6.10",
    "3",
    "02.06.09.00.1",
    "2.6.9.",
    "x",
    "1" + "0" * 30,
]
SITE_DIRS = [
    "",
    "/a.example",
    "/a.example/httpdocs",
    "/a.example/httpdocs/blog",
    "/a.example/httpdocs-old",
    "/a-example/café (1) 100%",
    "/a-example/\ue000",
    "/a-example/😀",
    "/b.example/line\nbreak\r",
    "/b.example/cache",
    "/b.example/backups-old/site",
    "/b.example/Backup/site",
    "/b.example/wordpress-backups/site",
    "/a.example/httpdocs/wp-content/plugins/bad-slider/wpos-analytics",
    "/.hidden/site",
    "2/outside",
]
SITE_FILES = [
    "index.php",
    "wp-login.php",
    "wp-comments-post.php",
    "wp-admin/admin.php",
    "wp-includes/a/wp-admin/b.php",
]
EDGE_CASE_SITE_FILES = [
    "wp-comments-posts.php",
    "wp-comments-posts.php",
    "sub/wp-comments-posts.php",
    "indéx.php",
    "in😀dex.php",
    "ndex.php",
    "inedx.php",
    "Index.php",
    "x.PHP",
    ".php",
    "cache/.x.php",
    "wp-content/uploads/_y.php",
    "wp-admins/c.php",
    "backup/wp-config.php",
    "backup-2/wp-config.php",
    "backup/deep/wp-config.php",
]
AGES = [
    None,
    timedelta(days=-1),
    timedelta(0),
    timedelta(days=1),
    timedelta(days=1) + MICROSECOND,
    timedelta(days=14),
    timedelta(days=14) + MICROSECOND,
    timedelta(days=31),
    timedelta(days=91),
    timedelta(days=366) - MICROSECOND,
    timedelta(days=366),
    timedelta(days=21000, seconds=0.5),
]

BASE_URLS = [
    "https://shop.example",
    "HTTPS://A.example:8/x",
    "https://a.example?",
    "b.example/",
    "x",
]
EXTRA_PATHS = [None, [], ["/", None, "", "/more", "/more"], ["/a.js", "/cart/"]]
STATUS_LINES = [
    "HTTP/1.1 200 OK",
    "HTTP/2 200",
    "http/1.0\t 404",
    "HTTP/1.1 404 Not Found",
    "HTTP/2 403 ",
    "HTTP/1.1 4040",
    "HTTP/1.1 403\r",
    "HTTP/1.1 ４０４",
    "HTTP/",
    "HTTP/1.1 302: Found",
    " HTTP/1.1 404",
]
HEADER_LINES = [
    "Server: nginx",
    "SERVER:Apache/2.4.51 (x) 7",
    "server: Darwin",
    "Server: Fedora",
    "Server:",
    "Server: \tÄKamai\tİ/1.",
    "Server: microſoft",
    "X-Server: php",
    "X-Powered-By: PHP/8.1.2",
    "Via: x-powered-by: y",
    "X-Generator:",
    "X-AspNetMvc-Version: 5",
    "X-AspNet-Version : 4",
    "Cache-Control: No-Store, no-cache,PRIVATE \t",
    "cache-control:",
    "Cache-Control: max-age=60\r",
    "Cache-Control: no-ſtore, private",
    "CDN-Cache-Control: no-store no-cache private",
    "X: 1\rCache-Control: hidden\u2028Server: 1.2\x85Set-Cookie: a",
    "Link: </404> HTTP",
    "Set-Cookie: sid=1; Secure; HttpOnly; SameSite=Lax",
    "SET-COOKIE:\tsecure_id =httponly; SameSite=None",
    "set-cookie: =x;\tsecure",
    "Set-Cookie: bare \t",
    "Set-Cookie:",
    "Set-Cookie: _WPFuuid=1",
    "Set-Cookie: a=1;  secure; b=_wpfuuid",
    "Set-Coo\u212aie: kelvin=1",
    " Set-Cookie: folded=1",
    "X-Frame-Options: DENY",
    "x-frame-options:",
    "Content-Security-Policy-Report-Only: x",
    "Permissions-Policy: a=(), b: c",
    "no colon",
    ": nameless",
    "",
]
BODY_FRAGMENTS = [
    'document.cookie="id=123; Secure";',
    'DOCUMENT.COOKIE \t= "SECURE_id=1";',
    'document.cookie="a=b; Secure";',
    "document.cookie\n='split=1';",
    "document.cookie='" + "😀" * 130 + "secure" + "x" * 40 + "';",
    "document.cookie='many=1';" * 22,
    '<script src="/js/SBJS.js">',
    "<script SRC='//cdn.example/sourcebuster.JS?v=1\">",
    '<script src="/a.js"></script><img src="b.json">',
    '<script src="HTTPS://CDN.example:8/c.js">',
    '<script src="https://shop.example/own.js">',
    '<script src="/wpforms-tracking.js">',
    'wpforms-tracking src="open.js',
    "sbjs.init({secure: true})",
    "sbjs.init({\nsecure: true})",
    "'secure' : TRUE",
    "var _wpfuuid;",
    "/* _wpfuuid */",
    "\n",
    "\n",
]
SCRIPT_BODIES = [
    None,
    "ure: true})",
    "{'secure': true}",
    "é" * 49_993 + "'secure': true",
    "é" * 49_993 + " 'secure': true",
    "s.src='/a.js'; s.src='//cdn.example/d.js'",
    "s.src='/e.js'",
    "s.src='/js/SBJS.js'; s.src='b.json'",
]

DOMAINS = [
    "a.example",
    "A.example",
    "a-example",
    "b.example",
    "shop.example",
    "a.example/httpdocs",
]
SETTINGS = [
    "true",
    "TRUE",
    "false",
    "False",
    "false",
    "false ",
    "falſe",
    "true\n",
    "1",
    "",
    None,
]
# Fake passwords for tests. Some are short, and some are substrings of others.
SECRETS = ["", *(f"unreal-{n}" if n % 9 else n for n in range(60))]
DB_NAMES = [
    "shop",
    "Shop",
    "a.b",
    "größe",
    "GRÖßE",
    "mysql2",
    "SYS",
    "Database",
    "my_phpmyadmin",
]
DB_NAMES += ["mysql", "mysql\n", " ", ".dot", "db_list", "", None]


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_file_entries(rng: Random) -> list[tuple]:
    entries = {}
    base_words = [f"w{n}" for n in range(40)]

    def add_entry(
        server: str, path: str, kind: str = "file", content: str | None = None
    ) -> None:
        if rng.random() < 0.06:
            kind = "dir" if kind == "file" else "file"
        age = rng.choice(AGES)
        size = rng.choice([None, 0, 8000, 8001, *rng.sample(range(1, 7000), 12)])
        text = None if rng.random() < 0.06 else content
        entries[server, path] = (
            server,
            path,
            kind,
            size,
            age if age is None else NOW - age,
            text,
        )

    def generate_code(n_lines: int) -> str:
        return rng.choice(["\n", "\r\n"]).join(rng.choices(CODE_SNIPPETS, k=n_lines))

    def generate_near_duplicate() -> str:
        prefix = base_words[: rng.randint(28, 40)]
        return " ".join(
            word if rng.random() < 0.96 else f"x{rng.random()}" for word in prefix
        )

    for server, _, root, dump_dir in [*SERVERS, UNKNOWN_SERVER]:
        add_entry(server, root, "dir")
        for site in [root + site_dir for site_dir in SITE_DIRS]:
            secrets = "".join(
                f"define( '{name}' ,'{rng.choice(SECRETS)}');\n"
                for name in rng.choices(["DB_PASSWORD", "AUTH_KEY", "db_password"], k=3)
            )
            injected_code = generate_code(rng.choice([0, 0, 0, 1, 3]))
            add_entry(server, f"{site}/wp-config.php", content=secrets + injected_code)
            for name in SITE_FILES:
                add_entry(
                    server,
                    f"{site}/{name}",
                    content=generate_code(1) if rng.random() < 0.04 else name,
                )
            for name in rng.sample(EDGE_CASE_SITE_FILES, rng.choice([0, 0, 2, 6])):
                content = rng.choice(
                    [
                        generate_near_duplicate(),
                        generate_near_duplicate(),
                        generate_code(1),
                    ]
                )
                add_entry(server, f"{site}/{name}", content=content)
            for slug in rng.sample(PLUGINS, 2):
                plugin_dir = f"{site}/wp-content/plugins/{slug}"
                content_by_path = {
                    plugin_dir: None,
                    f"{plugin_dir}/{slug}.php": f"Version: {rng.choice(VERSIONS)}\n{generate_code(2)}",
                    f"{plugin_dir}/wpos-analytics": None,
                    f"{plugin_dir}/wpos-analytics/class-anylc-admin.php": generate_code(
                        4
                    ),
                    f"{plugin_dir}/wpos-analytics/lib/class-anylc-admin.php": generate_code(
                        4
                    ),
                }
                for path in rng.sample(sorted(content_by_path), 4):
                    add_entry(
                        server,
                        path,
                        "dir" if content_by_path[path] is None else "file",
                        content_by_path[path],
                    )
        for vhost in rng.sample(
            ["a.example", "a-example", "b.example", ".hidden", "x/y"], 3
        ):
            suffixes = [
                "",
                "2/a.zip",
                "/a.zip",
                "/b.tar.gz",
                "/old/c.zip",
                "/d.ZIP",
                "/.e.zip",
                "/f",
            ]
            for name in rng.sample(suffixes, 6):
                add_entry(
                    server,
                    f"{ROOT}/{vhost}/wordpress-backups{name}",
                    "file" if name else "dir",
                )
        for name in [
            *filter(None, DB_NAMES),
            "",
            "SHOP",
            "axb",
            "old",
            "DB_LIST",
            "sub/gone",
        ]:
            add_entry(
                server,
                f"{dump_dir}/{name}{rng.choice(['.sql', '.sql', '.SQL', '.sql.gz'])}",
            )
    return _with_duplicates(rng, list(entries.values()))


def _scans(rng: Random) -> tuple[list[tuple], list[tuple]]:
    targets, captures, ids = [], [], count(-5)

    def generate_headers() -> str | None:
        hops = [
            [
                rng.choice(STATUS_LINES),
                *rng.choices(HEADER_LINES, k=rng.choice([0, 2, 7])),
            ]
            for _ in range(rng.choice([0, 1, 1, 1, 3]))
        ]
        text = "".join(
            line + rng.choice(["\r\n", "\n"]) for hop in hops for line in hop
        )
        return rng.choice([text, text, text, text[:-1], None])

    def generate_page() -> str | None:
        text = "".join(rng.choices(BODY_FRAGMENTS, k=rng.choice([0, 1, 5])))
        text += rng.choice(["", "", "Sbjs.init ( {a: 1, sec"])
        return rng.choice(
            [None, text, *[text.rjust(n, "😀") for n in (499, 500, 500, 500, 600)]]
        )

    for scan_id in ["scan-1", "scan-10", "scan-2", "Scan/ü 3", ""]:
        targets += [
            (next(ids), scan_id, blank_url, None, "web")
            for blank_url in (None, "", "/")
        ]
        for base_url in rng.sample(BASE_URLS, 4):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 2])):
                extra_paths = rng.choice(EXTRA_PATHS)
                raw_url = base_url + (
                    "/" if base_url.endswith("/") else rng.choice(["", "/"])
                )
                targets.append(
                    (
                        next(ids),
                        scan_id,
                        raw_url,
                        extra_paths,
                        rng.choice(["web", "win", None]),
                    )
                )
            omit_content = rng.random() < 0.15
            requests = [
                ("POST", base_url + DEFAULT_PATHS[3], generate_page),
                ("GET", base_url + "/more", generate_page),
            ]
            requests += [
                (m, base_url + path, generate_page)
                for path in DEFAULT_PATHS
                for m in ("GET", "HEAD")
            ]
            script_urls = [
                base_url + path for path in ("/js/SBJS.js", "/a.js", "/e.js")
            ]
            script_urls += [
                "https://cdn.example/d.js",
                "https://cdn.example/sourcebuster.JS?v=1",
            ]
            requests += [
                ("GET", url, lambda: rng.choice(SCRIPT_BODIES)) for url in script_urls
            ]
            for method, url, generate_body in requests:
                for _ in range(rng.choice([0, *[1] * 9, 2, 3])):
                    response = (
                        (None, None)
                        if omit_content
                        else (generate_headers(), generate_body())
                    )
                    captured_at = NOW - timedelta(minutes=rng.randrange(99))
                    ok = rng.random() < 0.9
                    captures.append(
                        (
                            next(ids),
                            scan_id,
                            base_url,
                            method,
                            url,
                            captured_at,
                            ok,
                            *response,
                        )
                    )
    return targets, _with_duplicates(rng, captures)


def generate_edge_case_polls(rng: Random, n_polls: int = 900) -> list[tuple]:
    """Generate polls in arrival order, at or near quarter hours, some late or future-dated."""
    polls = []
    for seq in range(n_polls):
        quarter_hour = seq * 100 // n_polls - 96 - rng.choice([0, 0, 0, 0, 1, 20])
        ts = (
            NOW
            + timedelta(minutes=15 * quarter_hour)
            + rng.choice([0, 0, 0, 1, -1, 4e8]) * MICROSECOND
        )
        domain = rng.choices(DOMAINS[:5], [10, 4, 2, 1, 0.1])[0]
        polls.append(
            (3 * seq, rng.choice(["web", "win", ""]), domain, ts, rng.choice(SETTINGS))
        )
    return polls


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every fleet table, keyed by table name."""
    rng = Random(seed)
    server_names = [server for server, *_ in [*SERVERS, UNKNOWN_SERVER]]
    entries = _generate_file_entries(rng)
    targets, captures = _scans(rng)
    catalog = [
        (s, db)
        for s in server_names
        if "system-only" not in s
        for db in rng.sample(DB_NAMES, 11)
    ]
    catalog += [
        ("system-only", "sys"),
        ("win-system-only", "sys"),
        ("win-system-only", None),
    ]
    payloads = [
        '{"a": 1}',
        '{"a": 2.5, "b c": null}',
        '{\n\t"t": "\\"größe\\" 😀"}',
        "",
        "a,b\r\n",
    ]
    payloads += ['{"a": 1, "mail": "a@x"}', '{"mail": "\\u0061@x"}', '{"mail": null}']
    return {
        "fleet_servers": [*SERVERS, IDLE_SERVER],
        "threat_list": [
            (rule_id, *rule)
            for rule_id, rule in enumerate(
                (k, p) for k, patterns in THREATS.items() for p in patterns
            )
        ],
        "file_entries": entries,
        "file_reviews": [
            (
                n,
                *entry[:2],
                NOW - rng.randint(3, 6) * DAY,
                rng.choice([True, False, None]),
            )
            for n, entry in enumerate(rng.choices(entries[:150], k=200))
        ],
        "scan_targets": targets,
        "http_captures": captures,
        "panel_domains": [
            (s, n, rng.choice(DOMAINS)) for s in server_names for n in range(9)
        ],
        "panel_hosting": [
            (s, n, rng.choice(SETTINGS)) for s in server_names for n in range(2, 11)
        ],
        "watchlist": [
            (
                rng.choice(server_names),
                rng.choice(DOMAINS),
                rng.choice(["ops@example.org", "Ops@example.org", "", None]),
                rng.choice(["b@example.org", "B@example.org", "", None]),
            )
            for _ in range(90)
        ],
        "setting_polls": _with_duplicates(rng, generate_edge_case_polls(rng)),
        "db_catalog": _with_duplicates(rng, catalog),
        "db_rows": [
            (
                *(server, db_name, table, row_id),
                NOW - timedelta(hours=22) - rng.choice([0, 1]) * MICROSECOND,
                None if rng.random() < 0.1 else rng.choice(payloads),
            )
            for server in server_names
            for db_name in filter(None, DB_NAMES)
            for table in rng.sample(
                ["posts", "Posts", "form entries", ""], rng.randint(0, 2)
            )
            for row_id in range(rng.randint(1, 3))
        ],
    }
