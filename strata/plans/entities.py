"""Users and teams from saved JSON API pages: landing, current state and reports.

``strata.sources.pages`` turns each good page into entity records and picks
the current version of every (kind, id).  Live entities are current versions
not marked deleted.  The reports below are joins and aggregations over those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import name_key, spaced_key, strip_ws
from strata.operators.graph import connected_components, hierarchy_closure
from strata.operators.relational import full_outer_pairs, override, salted_inner_join
from strata.sinks.current import merge_latest
from strata.session import materialize, source_tag
from strata.sinks.tables import save_table
from strata.sources.crawls import vget
from strata.sources.pages import PAGE_CTES_SQL, classify_pages, current_versions, entity_records, list_size, live, with_exact_entities
from strata.sources.tables import read_table


def _pages(spark: SparkSession, d: str, kind: str | None = None) -> DataFrame:
    p = read_table(spark, d, "entity_pages")
    return p if kind is None else p.where(F.col("kind") == kind)


def _current(spark: SparkSession, d: str, kind: str | None = None) -> DataFrame:
    return current_versions(entity_records(_pages(spark, d, kind)))


# ---------------------------------------------------------------- landing and validation


def page_validation(pages: DataFrame) -> DataFrame:
    """One row per page_id: outcome, entity counts and paging total.

    Copies of a page are removed after parsing, on the slim result, so no
    page body travels through a shuffle.
    """
    c = classify_pages(pages)
    ok = F.col("outcome") == "ok"
    missing = F.size(F.filter("data", lambda e: vget(e, "$.id", "string").isNull()))
    return c.select(
        "page_id",
        "kind",
        "status",
        "fetched_at",
        "outcome",
        F.when(ok, F.size("data")).cast("int").alias("entity_count"),
        F.when(ok, missing).cast("int").alias("missing_id"),
        vget("doc", "$.paging.total", "bigint").alias("paging_total"),
    ).dropDuplicates(["page_id"])


def failed_pages(pages: DataFrame) -> DataFrame:
    """Pages that are not ok, once per page_id, with the reason and the body as received."""
    c = classify_pages(pages).where(F.col("outcome") != "ok")
    return c.select(
        "page_id", "kind", "status", "fetched_at", F.col("outcome").alias("reason"), "body"
    ).dropDuplicates(["page_id"])


def run_entity_page_validation(spark: SparkSession, d: str) -> DataFrame:
    """Validate every page; pages that are not ok go to the quarantine table."""
    pages = _pages(spark, d)
    save_table(spark, failed_pages(pages), "quarantine", "entity_pages")
    return page_validation(pages)


def bronze_envelopes(pages: DataFrame) -> DataFrame:
    """Landed pages: one row per good page with its entity list as string maps.

    Values keep the text that they were received with, such as ``0.10``.
    """
    c = classify_pages(pages.dropDuplicates(["page_id"])).where(F.col("outcome") == "ok")
    found = c.select(
        "page_id",
        "kind",
        "fetched_at",
        F.concat(F.lit("bronze_"), F.col("kind"), F.lit("_omd_data")).alias("bronze_table"),
        F.size("data").cast("int").alias("entity_count"),
        vget("doc", "$.paging.total", "bigint").alias("paging_total"),
        vget("doc", "$.paging.after", "string").alias("paging_after"),
        "body",
        "data",
    )
    return with_exact_entities(found)


def run_bronze_entity_extract(spark: SparkSession, d: str) -> DataFrame:
    """Land good pages as bronze envelope tables per kind; quarantine the rest."""
    pages = _pages(spark, d)
    save_table(spark, failed_pages(pages), "quarantine", "entity_pages")
    return save_table(spark, bronze_envelopes(pages), "bronze", "entity_envelopes", partition_by=["kind"]).select(
        "page_id", "kind", "fetched_at", "bronze_table", "entity_count", "paging_total", "paging_after", "data"
    )


# ---------------------------------------------------------------- current tables

USER_COLUMNS = (
    "id",
    "name",
    "displayName",
    "email",
    "is_bot",
    "is_admin",
    "deleted",
    "version",
    "updated_at",
    "domain_count",
    "team_count",
    "last_seen_at",
)
TEAM_COLUMNS = (
    "id",
    "name",
    "fullyQualifiedName",
    "displayName",
    "teamType",
    "description",
    "is_joinable",
    "deleted",
    "version",
    "updated_at",
    "parent_id",
    "domain_count",
    "last_seen_at",
)
_ORDER = ["updated_at", "version", "_fetched_at", "_page_id"]


def user_rows(current: DataFrame) -> DataFrame:
    return current.select(
        *USER_COLUMNS[:9],
        list_size("domains").alias("domain_count"),
        list_size("teams").alias("team_count"),
        "last_seen_at",
        F.col("fetched_at").alias("_fetched_at"),
        F.col("page_id").alias("_page_id"),
    )


def team_rows(current: DataFrame) -> DataFrame:
    return current.select(
        *TEAM_COLUMNS[:10],
        F.get(F.col("parents"), 0)["id"].alias("parent_id"),
        list_size("domains").alias("domain_count"),
        "last_seen_at",
        F.col("fetched_at").alias("_fetched_at"),
        F.col("page_id").alias("_page_id"),
    )


def run_user_current_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Upsert each user's newest version into the current user table."""
    rows = user_rows(_current(spark, d, "users"))
    name = "current_users_" + source_tag(d, *rows.columns)
    merged = merge_latest(spark, rows, "silver", name, ["id"], _ORDER, ("last_seen_at",))
    return merged.select(*USER_COLUMNS)


def run_team_current_upsert(spark: SparkSession, d: str) -> DataFrame:
    """Upsert each team's newest version into the current team table."""
    rows = team_rows(_current(spark, d, "teams"))
    name = "current_teams_" + source_tag(d, *rows.columns)
    merged = merge_latest(spark, rows, "silver", name, ["id"], _ORDER, ("last_seen_at",))
    return merged.select(*TEAM_COLUMNS)


def user_history(records: DataFrame) -> DataFrame:
    """Validity intervals: one row per distinct (id, updatedAt, version) of each user."""
    r = records.where(F.col("id").isNotNull() & F.col("updated_ms").isNotNull())
    best = F.max_by(F.struct("displayName", "email", "deleted"), F.struct("fetched_at", "page_id"))
    versions = r.groupBy("id", "updated_ms", "version").agg(best.alias("v")).select(
        "id", "version", F.timestamp_millis("updated_ms").alias("valid_from"), "v.*"
    )
    w = Window.partitionBy("id").orderBy("valid_from", "version")
    nxt = F.lead("valid_from").over(w)
    last = F.lead(F.lit(1)).over(w).isNull()
    return versions.select(
        "id", "version", "valid_from", nxt.alias("valid_to"), "displayName", "email", "deleted", last.alias("is_current")
    )


def run_user_history_scd2(spark: SparkSession, d: str) -> DataFrame:
    return user_history(entity_records(_pages(spark, d, "users")))


# ---------------------------------------------------------------- reports


def run_users_without_domain(spark: SparkSession, d: str) -> DataFrame:
    u = live(_current(spark, d, "users"))
    return u.where(list_size("domains") == 0).select("id", "name", "displayName", "email")


def run_teams_without_domain(spark: SparkSession, d: str) -> DataFrame:
    t = live(_current(spark, d, "teams"))
    return t.where(list_size("domains") == 0).select("id", "name", "teamType", "fullyQualifiedName")


def run_deleted_entities(spark: SparkSession, d: str) -> DataFrame:
    c = _current(spark, d)
    return c.where(F.coalesce("deleted", F.lit(False))).select(
        "kind", "id", "name", F.col("updated_at").alias("deleted_at")
    )


def memberships(current: DataFrame) -> DataFrame:
    """One row per element of each entity's domains list: kind, id, position, d (reference)."""
    return current.select("kind", "id", F.posexplode("domains").alias("_p", "d")).select(
        "kind", "id", (F.col("_p") + 1).cast("int").alias("position"), "d"
    )


def run_user_domain_memberships(spark: SparkSession, d: str) -> DataFrame:
    u = live(_current(spark, d, "users"))
    m = memberships(u)
    return m.select(
        F.col("id").alias("user_id"),
        "position",
        F.col("d.id").alias("domain_id"),
        F.col("d.name").alias("domain_name"),
        F.col("d.displayName").alias("domain_display_name"),
    )


def run_domain_membership_counts(spark: SparkSession, d: str) -> DataFrame:
    m = memberships(live(_current(spark, d))).where(F.col("d.id").isNotNull())
    return m.groupBy(F.col("d.id").alias("domain_id")).agg(
        F.array_sort(F.collect_set("d.displayName")).alias("display_name_list"),
        F.count_distinct(F.when(F.col("kind") == "users", F.col("id"))).alias("users"),
        F.count_distinct(F.when(F.col("kind") == "teams", F.col("id"))).alias("teams"),
    )


def domain_pairs(memberships: DataFrame) -> DataFrame:
    """Each user and team of ``memberships(kind, id, domain)`` with a common domain, and how many they share.

    Users with the same domains share them with the same teams.  So teams are matched once with each
    set of domains that users have, and only then with the users: pairs come out counted, and
    no step sorts or shuffles them.
    """
    m = materialize(memberships.select("kind", "id", "domain").distinct())
    users = m.where("kind = 'users'").groupBy(F.col("id").alias("user_id")).agg(F.array_sort(F.collect_set("domain")).alias("_held"))
    teams = m.where("kind = 'teams'").select(F.col("id").alias("team_id"), F.col("domain").alias("_team_domain"))
    users = materialize(users)
    sets = users.select("_held").distinct().select(F.col("_held").alias("_set"), F.explode("_held").alias("_domain"))
    shared = salted_inner_join(sets, teams, "_domain", "_team_domain", F.xxhash64("_set"))
    shared = shared.groupBy("_set", "team_id").agg(F.count("*").cast("int").alias("shared_domains"))
    pairs = salted_inner_join(users, shared, "_held", "_set", F.xxhash64("user_id"))
    return pairs.select("user_id", "team_id", "shared_domains")


def run_user_team_domain_pairs(spark: SparkSession, d: str) -> DataFrame:
    """Distinct (user, team) pairs sharing a domain id, with the number shared."""
    m = memberships(live(_current(spark, d))).where(F.col("d.id").isNotNull())
    return domain_pairs(m.select("kind", "id", F.col("d.id").alias("domain")))


def run_duplicate_user_emails(spark: SparkSession, d: str) -> DataFrame:
    u = live(_current(spark, d, "users")).withColumn("email_key", name_key(F.col("email")))
    u = u.where(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    return (
        u.groupBy("email_key")
        .agg(F.array_sort(F.collect_set("id")).alias("user_ids"))
        .withColumn("users", F.size("user_ids").cast("bigint"))
        .where(F.col("users") >= 2)
    )


def run_shared_display_names(spark: SparkSession, d: str) -> DataFrame:
    u = live(_current(spark, d, "users")).withColumn("display_name", strip_ws(F.col("displayName")))
    u = u.where(F.col("display_name").isNotNull() & (F.col("display_name") != ""))
    return u.groupBy("display_name").agg(F.count_distinct("id").alias("users")).where(F.col("users") >= 2)


def run_team_rosters(spark: SparkSession, d: str) -> DataFrame:
    cur = live(_current(spark, d))
    members = (
        cur.where(F.col("kind") == "users")
        .select(F.col("id").alias("user_id"), F.explode("teams").alias("t"))
        .select(F.col("t.id").alias("team_id"), "user_id")
        .where(F.col("team_id").isNotNull())
        .distinct()
    )
    teams = cur.where(F.col("kind") == "teams").select(F.col("id").alias("team_id"), F.col("name").alias("team_name"))
    return members.join(teams, "team_id", "left").select("team_id", "user_id", "team_name")


def run_owner_user_match(spark: SparkSession, d: str, mail_domain: str = "corp.example") -> DataFrame:
    owners = read_table(spark, d, "table_owners").where(F.col("Owner").isNotNull()).select(
        F.col("Owner").alias("owner")
    ).distinct()
    users = live(_current(spark, d, "users")).withColumn("_key", spaced_key(F.col("displayName")))
    per_key = users.where(F.col("_key").isNotNull()).groupBy("_key").agg(
        F.count_distinct("id").alias("matched_users"), F.max("email").alias("_email")
    )
    o = owners.withColumn("_key", spaced_key(F.col("owner")))
    return o.join(per_key, "_key", "left").select(
        "owner",
        F.concat(F.lower("owner"), F.lit("@" + mail_domain)).alias("derived_email"),
        F.coalesce("matched_users", F.lit(0)).cast("bigint").alias("matched_users"),
        F.when(F.col("matched_users") == 1, F.col("_email")).alias("user_email"),
    )


def run_entity_attribute_profile(spark: SparkSession, d: str) -> DataFrame:
    c = _current(spark, d)
    totals = c.groupBy("kind").agg(F.count("*").alias("entities"))
    attrs = c.select("kind", F.explode("attrs").alias("attribute", "value"))
    per = attrs.groupBy("kind", "attribute").agg(F.count("value").alias("present"))
    return per.join(totals, "kind").withColumn("share", F.col("present") / F.col("entities"))


# ---------------------------------------------------------------- directory from JSON entities


def directory_from_entities(current: DataFrame, overrides: DataFrame, default_name: str = "UNKNOWN") -> DataFrame:
    """Domain directory over every domain of each live user and team, values kept whole."""
    cur = materialize(
        live(current).select("kind", "id", "displayName", "email", "teamType", "fullyQualifiedName", "description", "domains")
    )
    users = cur.where(F.col("kind") == "users").select(
        "id",
        F.col("displayName").alias("User_Name"),
        "email",
        F.posexplode_outer(F.when(list_size("domains") > 0, F.col("domains"))).alias("_p", "d"),
    ).select(
        F.xxhash64("id", "_p").alias("_u_id"),
        "User_Name",
        "email",
        F.col("d.displayName").alias("department"),
    )
    users = override(users, overrides, "User_Name", "User_Name", "department", "department")
    users = users.withColumn("User_Name", F.coalesce("User_Name", F.lit(default_name))).where(
        F.col("department").isNotNull()
    )
    teams = (
        cur.where(F.col("kind") == "teams")
        .select("teamType", "fullyQualifiedName", "description", F.explode("domains").alias("d"))
        .where(F.col("d.type").isNotNull())
        .select(
            F.col("d.displayName").alias("_t_dept"),
            F.col("teamType").alias("team_type"),
            F.col("fullyQualifiedName").alias("teamname"),
            F.col("description").alias("team_description"),
        )
    )
    u = users.select(F.col("department").alias("_u_dept"), "User_Name", "email", "_u_id")
    pairs = full_outer_pairs(u, teams, "_u_dept", "_t_dept", F.col("_u_id"))
    return pairs.select(
        F.coalesce("_t_dept", "_u_dept").alias("Domain"), "team_type", "teamname", "team_description", "User_Name", "email"
    )


def run_domain_directory_all_domains(spark: SparkSession, d: str) -> DataFrame:
    return directory_from_entities(_current(spark, d), read_table(spark, d, "department_overrides"))


# ---------------------------------------------------------------- hierarchy and graph


def team_edges(current: DataFrame) -> DataFrame:
    """Child-to-parent edges of live teams: ``child, parent``."""
    t = live(current).where(F.col("kind") == "teams")
    return (
        t.select(F.col("id").alias("child"), F.explode("parents").alias("p"))
        .select("child", F.col("p.id").alias("parent"))
        .where(F.col("parent").isNotNull())
        .distinct()
    )


def run_team_hierarchy_closure(spark: SparkSession, d: str) -> DataFrame:
    return hierarchy_closure(spark, team_edges(_current(spark, d, "teams")))


def run_team_hierarchy_user_rollup(spark: SparkSession, d: str) -> DataFrame:
    cur = materialize(_current(spark, d).select("kind", "id", "deleted", "parents", "teams"))
    closure = hierarchy_closure(spark, team_edges(cur))
    live_cur = live(cur)
    teams = live_cur.where(F.col("kind") == "teams").select(F.col("id").alias("team_id"))
    members = (
        live_cur.where(F.col("kind") == "users")
        .select(F.col("id").alias("user_id"), F.explode("teams").alias("t"))
        .select(F.col("t.id").alias("member_of"), "user_id")
        .where(F.col("member_of").isNotNull())
        .distinct()
    )
    ids = teams.unionByName(closure.select(F.col("ancestor_id").alias("team_id"))).distinct()
    # Each team counts its own members and those of every team below it.
    up = closure.select(F.col("team_id").alias("member_of"), F.col("ancestor_id").alias("team_id")).unionByName(
        ids.select(F.col("team_id").alias("member_of"), "team_id")
    ).distinct()
    direct = members.groupBy(F.col("member_of").alias("team_id")).agg(F.count_distinct("user_id").alias("direct_members"))
    rolled = members.join(up, "member_of").groupBy("team_id").agg(F.count_distinct("user_id").alias("all_members"))
    return (
        ids.join(direct, "team_id", "left")
        .join(rolled, "team_id", "left")
        .select(
            "team_id",
            F.coalesce("direct_members", F.lit(0)).alias("direct_members"),
            F.coalesce("all_members", F.lit(0)).alias("all_members"),
        )
    )


def run_domain_link_components(spark: SparkSession, d: str) -> DataFrame:
    """Connected groups of users, teams and domains (domain references, team memberships)."""
    cur = materialize(live(_current(spark, d)).select("kind", "id", "domains", "teams"))
    ents = cur.select(
        F.col("id").alias("node_id"), F.when(F.col("kind") == "users", "user").otherwise("team").alias("node_kind")
    )
    dom_edges = cur.select(F.col("id").alias("src"), F.explode("domains").alias("x")).select(
        "src", F.col("x.id").alias("dst"), F.lit("domain").alias("dst_kind")
    )
    member_edges = cur.where(F.col("kind") == "users").select(F.col("id").alias("src"), F.explode("teams").alias("x")).select(
        "src", F.col("x.id").alias("dst"), F.lit("team").alias("dst_kind")
    )
    edges = dom_edges.unionByName(member_edges).where(F.col("dst").isNotNull())
    referenced = edges.select(F.col("dst").alias("node_id"), F.col("dst_kind").alias("node_kind"))
    # An entity's own kind wins over how others reference its id.
    nodes = ents.unionByName(referenced).groupBy("node_id").agg(
        F.min(F.when(F.col("node_kind") == "user", 0).when(F.col("node_kind") == "team", 1).otherwise(2)).alias("_k")
    )
    nodes = nodes.select(
        "node_id", F.when(F.col("_k") == 0, "user").when(F.col("_k") == 1, "team").otherwise("domain").alias("node_kind")
    )
    labels = connected_components(spark, nodes.select("node_id"), edges.select("src", "dst"))
    return nodes.join(labels, "node_id").select("node_id", "node_kind", "component_id")


# ---------------------------------------------------------------- check SQL
# DuckDB-dialect statements over an ``entity_pages`` view (plus other raw
# tables where named); tests compare them with the Spark jobs.

_WS = r"'^[\t\n\v\f\r\x{85}\p{Z}]+|[\t\n\v\f\r\x{85}\p{Z}]+$'"
_SPACED = r"lower(regexp_replace(regexp_replace({c}, '[\t\n\v\f\r\x{{85}}\p{{Z}}]+', ' ', 'g'), '^ +| +$', '', 'g'))"
_MEM = """
mem AS (SELECT kind, id, unnest(json_extract(e, '$.domains[*]')) AS d,
               CAST(generate_subscripts(json_extract(e, '$.domains[*]'), 1) AS INTEGER) AS position FROM live)
"""


def _bool(k: str) -> str:
    return f"TRY_CAST(json_extract_string(e, '$.{k}') AS BOOLEAN)"


def _count(k: str) -> str:
    return f"CAST(coalesce(json_array_length(e, '$.{k}'), 0) AS INTEGER)"


USER_CURRENT_UPSERT_SQL = f"""WITH {PAGE_CTES_SQL}
SELECT id, name, displayName, email, {_bool('isBot')} AS is_bot, {_bool('isAdmin')} AS is_admin, deleted, version,
       make_timestamp(updated_ms * 1000) AS updated_at, {_count('domains')} AS domain_count,
       {_count('teams')} AS team_count, last_seen_at
FROM cur WHERE kind = 'users'"""

TEAM_CURRENT_UPSERT_SQL = f"""WITH {PAGE_CTES_SQL}
SELECT id, name, fullyQualifiedName, displayName, teamType, description, {_bool('isJoinable')} AS is_joinable,
       deleted, version, make_timestamp(updated_ms * 1000) AS updated_at,
       json_extract_string(e, '$.parents[0].id') AS parent_id, {_count('domains')} AS domain_count, last_seen_at
FROM cur WHERE kind = 'teams'"""

USER_HISTORY_SCD2_SQL = f"""WITH {PAGE_CTES_SQL},
v AS (SELECT id, updated_ms, version, displayName, email, deleted FROM rec
      WHERE kind = 'users' AND id IS NOT NULL AND updated_ms IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id, updated_ms, version ORDER BY fetched_at DESC, page_id DESC) = 1)
SELECT id, version, make_timestamp(updated_ms * 1000) AS valid_from,
       lead(make_timestamp(updated_ms * 1000)) OVER w AS valid_to, displayName, email, deleted,
       lead(id) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY id ORDER BY updated_ms, version NULLS FIRST)"""

USERS_WITHOUT_DOMAIN_SQL = f"""WITH {PAGE_CTES_SQL}
SELECT id, name, displayName, email FROM live WHERE kind = 'users' AND {_count('domains')} = 0"""

TEAMS_WITHOUT_DOMAIN_SQL = f"""WITH {PAGE_CTES_SQL}
SELECT id, name, teamType, fullyQualifiedName FROM live WHERE kind = 'teams' AND {_count('domains')} = 0"""

DELETED_ENTITIES_SQL = f"""WITH {PAGE_CTES_SQL}
SELECT kind, id, name, make_timestamp(updated_ms * 1000) AS deleted_at FROM cur WHERE deleted"""

USER_DOMAIN_MEMBERSHIPS_SQL = f"""WITH {PAGE_CTES_SQL}, {_MEM}
SELECT id AS user_id, position, json_extract_string(d, '$.id') AS domain_id, json_extract_string(d, '$.name') AS domain_name,
       json_extract_string(d, '$.displayName') AS domain_display_name
FROM mem WHERE kind = 'users'"""

DOMAIN_MEMBERSHIP_COUNTS_SQL = f"""WITH {PAGE_CTES_SQL}, {_MEM},
m AS (SELECT kind, id, json_extract_string(d, '$.id') AS domain_id, json_extract_string(d, '$.displayName') AS dn FROM mem)
SELECT domain_id, coalesce(list_sort(list(DISTINCT dn) FILTER (WHERE dn IS NOT NULL)), []) AS display_name_list,
       count(DISTINCT id) FILTER (WHERE kind = 'users') AS users, count(DISTINCT id) FILTER (WHERE kind = 'teams') AS teams
FROM m WHERE domain_id IS NOT NULL GROUP BY domain_id"""

USER_TEAM_DOMAIN_PAIRS_SQL = f"""WITH {PAGE_CTES_SQL}, {_MEM},
m AS (SELECT kind, id, json_extract_string(d, '$.id') AS dom FROM mem),
ud AS (SELECT DISTINCT id AS user_id, dom FROM m WHERE kind = 'users' AND dom IS NOT NULL),
td AS (SELECT DISTINCT id AS team_id, dom FROM m WHERE kind = 'teams' AND dom IS NOT NULL)
SELECT user_id, team_id, CAST(count(*) AS INTEGER) AS shared_domains FROM ud JOIN td ON ud.dom = td.dom
GROUP BY user_id, team_id"""

DUPLICATE_USER_EMAILS_SQL = f"""WITH {PAGE_CTES_SQL},
k AS (SELECT id, lower(regexp_replace(email, {_WS}, '', 'g')) AS email_key FROM live WHERE kind = 'users')
SELECT email_key, list_sort(list(DISTINCT id)) AS user_ids, count(DISTINCT id) AS users
FROM k WHERE email_key IS NOT NULL AND email_key <> '' GROUP BY email_key HAVING count(DISTINCT id) >= 2"""

SHARED_DISPLAY_NAMES_SQL = f"""WITH {PAGE_CTES_SQL},
k AS (SELECT id, regexp_replace(displayName, {_WS}, '', 'g') AS display_name FROM live WHERE kind = 'users')
SELECT display_name, count(DISTINCT id) AS users FROM k
WHERE display_name IS NOT NULL AND display_name <> '' GROUP BY display_name HAVING count(DISTINCT id) >= 2"""

TEAM_ROSTERS_SQL = f"""WITH {PAGE_CTES_SQL},
t0 AS (SELECT id AS user_id, unnest(json_extract(e, '$.teams[*]')) AS t FROM live WHERE kind = 'users'),
m AS (SELECT DISTINCT json_extract_string(t, '$.id') AS team_id, user_id FROM t0 WHERE json_extract_string(t, '$.id') IS NOT NULL)
SELECT m.team_id, m.user_id, lt.name AS team_name
FROM m LEFT JOIN (SELECT id, name FROM live WHERE kind = 'teams') lt ON lt.id = m.team_id"""

OWNER_USER_MATCH_SQL = f"""WITH {PAGE_CTES_SQL},
o AS (SELECT DISTINCT Owner AS owner FROM table_owners WHERE Owner IS NOT NULL),
uk AS (SELECT {_SPACED.format(c='displayName')} AS k, count(DISTINCT id) AS n, max(email) AS em
       FROM live WHERE kind = 'users' AND displayName IS NOT NULL GROUP BY 1)
SELECT owner, lower(owner) || '@corp.example' AS derived_email, coalesce(uk.n, 0) AS matched_users,
       CASE WHEN uk.n = 1 THEN uk.em END AS user_email
FROM o LEFT JOIN uk ON uk.k = {_SPACED.format(c='owner')}"""

ENTITY_ATTRIBUTE_PROFILE_SQL = f"""WITH {PAGE_CTES_SQL},
tot AS (SELECT kind, count(*) AS entities FROM cur GROUP BY kind),
k AS (SELECT kind, e, unnest(json_keys(e)) AS attribute FROM cur WHERE json_type(e) = 'OBJECT'),
per AS (SELECT kind, attribute,
               count(*) FILTER (WHERE json_type(e, '$."' || attribute || '"') <> 'NULL') AS present
        FROM k GROUP BY kind, attribute)
SELECT per.kind, attribute, present, entities, present / entities AS share FROM per JOIN tot ON tot.kind = per.kind"""

DOMAIN_DIRECTORY_ALL_DOMAINS_SQL = f"""WITH {PAGE_CTES_SQL},
um0 AS (SELECT displayName AS dn, email,
               unnest(CASE WHEN {_count('domains')} > 0 THEN json_extract(e, '$.domains[*]') ELSE [NULL::JSON] END) AS d
        FROM live WHERE kind = 'users'),
um AS (SELECT dn, email, json_extract_string(d, '$.displayName') AS dept FROM um0),
ub AS (SELECT coalesce(dn, 'UNKNOWN') AS User_Name, email, coalesce(ov.department, dept) AS department
       FROM um LEFT JOIN department_overrides ov ON um.dn = ov.User_Name
       WHERE coalesce(ov.department, dept) IS NOT NULL),
tm0 AS (SELECT teamType, fullyQualifiedName, description, unnest(json_extract(e, '$.domains[*]')) AS d
        FROM live WHERE kind = 'teams'),
tm AS (SELECT teamType AS team_type, fullyQualifiedName AS teamname, description AS team_description,
              json_extract_string(d, '$.displayName') AS department
       FROM tm0 WHERE json_extract_string(d, '$.type') IS NOT NULL)
SELECT coalesce(t.department, u.department) AS Domain, t.team_type, t.teamname, t.team_description, u.User_Name, u.email
FROM tm t FULL JOIN ub u ON t.department = u.department"""

_PAGE_OUTCOME = """
v0 AS (SELECT *, CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body) THEN body END AS jb FROM p),
v AS (
  SELECT *,
    CASE WHEN status IS NULL OR status <> 200 THEN 'http_error'
         WHEN jb IS NULL OR json_type(jb) <> 'OBJECT' OR coalesce(json_type(jb, '$.data'), '') <> 'ARRAY' THEN 'unparseable'
         ELSE 'ok' END AS outcome,
    CASE WHEN json_type(jb) = 'OBJECT' THEN jb END AS doc
  FROM v0)
"""

ENTITY_PAGE_VALIDATION_SQL = f"""WITH {PAGE_CTES_SQL}, {_PAGE_OUTCOME}
SELECT page_id, kind, status, fetched_at, outcome,
       CASE WHEN outcome = 'ok' THEN CAST(json_array_length(doc, '$.data') AS INTEGER) END AS entity_count,
       CASE WHEN outcome = 'ok' THEN CAST(len(list_filter(json_extract(doc, '$.data[*]'),
            lambda x: json_extract_string(x, '$.id') IS NULL)) AS INTEGER) END AS missing_id,
       TRY_CAST(json_extract_string(doc, '$.paging.total') AS BIGINT) AS paging_total
FROM v"""

BRONZE_ENTITY_EXTRACT_SQL = f"""WITH {PAGE_CTES_SQL}, {_PAGE_OUTCOME}
SELECT page_id, kind, fetched_at, 'bronze_' || kind || '_omd_data' AS bronze_table,
       CAST(json_array_length(doc, '$.data') AS INTEGER) AS entity_count,
       TRY_CAST(json_extract_string(doc, '$.paging.total') AS BIGINT) AS paging_total,
       json_extract_string(doc, '$.paging.after') AS paging_after,
       list_transform(json_extract(doc, '$.data[*]'), lambda x: CASE WHEN json_type(x) = 'OBJECT' THEN
         map_from_entries(list_transform(json_keys(x),
           lambda k: {{'key': k, 'value': json_extract_string(x, '$."' || k || '"')}}))
         ELSE MAP {{}} END) AS data
FROM v WHERE outcome = 'ok'"""

_TEAM_WALK = """
tedges AS (
  SELECT DISTINCT id AS child, json_extract_string(p, '$.id') AS parent
  FROM (SELECT id, unnest(json_extract(e, '$.parents[*]')) AS p FROM live WHERE kind = 'teams')
  WHERE json_extract_string(p, '$.id') IS NOT NULL),
walk(team_id, ancestor_id, distance, seen) AS (
  SELECT child, parent, 1, [child, parent] FROM tedges
  UNION ALL
  SELECT w.team_id, t.parent, w.distance + 1, list_append(w.seen, t.parent)
  FROM walk w JOIN tedges t ON w.ancestor_id = t.child
  WHERE w.ancestor_id <> w.team_id AND (t.parent = w.team_id OR NOT list_contains(w.seen, t.parent))),
closure AS (SELECT team_id, ancestor_id, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY 1, 2)
"""

TEAM_HIERARCHY_CLOSURE_SQL = f"WITH RECURSIVE {PAGE_CTES_SQL}, {_TEAM_WALK} SELECT team_id, ancestor_id, distance FROM closure"

TEAM_HIERARCHY_USER_ROLLUP_SQL = f"""WITH RECURSIVE {PAGE_CTES_SQL}, {_TEAM_WALK},
lteams AS (SELECT id FROM live WHERE kind = 'teams'),
mem AS (
  SELECT DISTINCT json_extract_string(t, '$.id') AS member_of, id AS user_id
  FROM (SELECT id, unnest(json_extract(e, '$.teams[*]')) AS t FROM live WHERE kind = 'users')
  WHERE json_extract_string(t, '$.id') IS NOT NULL),
ids AS (SELECT id AS team_id FROM lteams UNION SELECT ancestor_id FROM closure),
up AS (SELECT team_id AS member_of, ancestor_id AS team_id FROM closure UNION SELECT team_id, team_id FROM ids),
direct AS (SELECT member_of AS team_id, count(DISTINCT user_id) AS n FROM mem GROUP BY 1),
rolled AS (SELECT up.team_id, count(DISTINCT user_id) AS n FROM mem JOIN up ON mem.member_of = up.member_of GROUP BY 1)
SELECT ids.team_id, coalesce(direct.n, 0) AS direct_members, coalesce(rolled.n, 0) AS all_members
FROM ids LEFT JOIN direct ON direct.team_id = ids.team_id LEFT JOIN rolled ON rolled.team_id = ids.team_id"""

DOMAIN_LINK_COMPONENTS_SQL = f"""WITH RECURSIVE {PAGE_CTES_SQL},
ents AS (SELECT id AS node_id, CASE WHEN kind = 'users' THEN 0 ELSE 1 END AS k FROM live),
dom AS (SELECT id AS src, json_extract_string(x, '$.id') AS dst, 2 AS k
        FROM (SELECT id, unnest(json_extract(e, '$.domains[*]')) AS x FROM live)),
mem AS (SELECT id AS src, json_extract_string(x, '$.id') AS dst, 1 AS k
        FROM (SELECT id, unnest(json_extract(e, '$.teams[*]')) AS x FROM live WHERE kind = 'users')),
edges AS (SELECT src, dst, k FROM dom WHERE dst IS NOT NULL UNION ALL SELECT src, dst, k FROM mem WHERE dst IS NOT NULL),
nodes AS (SELECT node_id, min(k) AS k FROM (SELECT node_id, k FROM ents UNION ALL SELECT dst, k FROM edges) GROUP BY node_id),
und AS (SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
reach(node_id, comp) AS (
  SELECT node_id, node_id FROM nodes
  UNION
  SELECT u.dst, r.comp FROM reach r JOIN und u ON u.src = r.node_id)
SELECT n.node_id, CASE n.k WHEN 0 THEN 'user' WHEN 1 THEN 'team' ELSE 'domain' END AS node_kind, min(r.comp) AS component_id
FROM nodes n JOIN reach r ON r.node_id = n.node_id GROUP BY n.node_id, n.k"""
