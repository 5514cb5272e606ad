"""Analytic reports over the venture-capital sources.

Each report is a declarative DataFrame plan: aggregations run with map-side
partial aggregation, distinct counts use Spark's expand-based two-level
aggregation (so a hot investor or company is never gathered into one task),
and global rankings use the range-partitioned numbering of
``starloom.operators.keys`` instead of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import strict_date
from starloom.functions.money import to_usd
from starloom.functions.text import lower_trim, upper_code
from starloom.operators.graph import salted_self_pairs
from starloom.operators.keys import assign_surrogate_key
from starloom.operators.ordered import ordered_running
from starloom.sources.readers import read_table_files


def _src(spark, source_dir, name):
    return read_table_files(spark, source_dir, name)


# Investors ---------------------------------------------------------------------------------------


def build_investor_activity_by_year(investments: DataFrame, rounds: DataFrame) -> DataFrame:
    r = rounds.where(F.col("funded_at").isNotNull()).select(
        "funding_round_id", F.year("funded_at").alias("year"), "raised_amount_usd"
    )
    inv = investments.select("investor_object_id", "funding_round_id", "funded_object_id").join(r, "funding_round_id")
    counts = inv.groupBy("investor_object_id", "year").agg(
        F.count(F.lit(1)).alias("investments"),
        F.count_distinct("funding_round_id").alias("rounds"),
        F.count_distinct("funded_object_id").alias("companies"),
    )
    per_round = inv.select("investor_object_id", "year", "funding_round_id", "raised_amount_usd").distinct()
    amounts = per_round.groupBy("investor_object_id", "year").agg(
        F.sum("raised_amount_usd").cast("decimal(25,2)").alias("round_amount_usd")
    )
    same = F.col("c.investor_object_id").eqNullSafe(F.col("a.investor_object_id")) & (F.col("c.year") == F.col("a.year"))
    return counts.alias("c").join(amounts.alias("a"), same).select(
        "c.investor_object_id", F.col("c.year").cast("int"), "investments", "rounds", "companies", "round_amount_usd"
    )


def investor_activity_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly investments, rounds, companies and round sizes of every investor."""
    return build_investor_activity_by_year(_src(spark, source_dir, "investments"), _src(spark, source_dir, "funding_rounds"))


def build_top_investors_by_deals(investments: DataFrame, k: int = 100) -> DataFrame:
    per = investments.groupBy("investor_object_id").agg(
        F.count_distinct("funding_round_id").alias("rounds"),
        F.count_distinct("funded_object_id").alias("companies"),
    )
    order = [F.col("rounds").desc(), F.col("companies").desc(), F.col("investor_object_id").asc()]
    # A distributed top-k (TakeOrderedAndProject) keeps k rows; ranking them is then a bounded window.
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "investor_object_id", "rounds", "companies",
    )


def top_investors_by_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred investors that joined the most rounds."""
    return build_top_investors_by_deals(_src(spark, source_dir, "investments"))


def co_investment_edges(investments: DataFrame, min_rounds_per_investor: int = 1) -> DataFrame:
    """Distinct (funding_round_id, investor) memberships, optionally pruned to active investors."""
    m = investments.select("funding_round_id", "investor_object_id").where(
        F.col("funding_round_id").isNotNull() & F.col("investor_object_id").isNotNull()
    ).distinct()
    if min_rounds_per_investor > 1:
        active = m.groupBy("investor_object_id").agg(F.count(F.lit(1)).alias("n")).where(
            F.col("n") >= min_rounds_per_investor
        )
        m = m.join(active.select("investor_object_id"), "investor_object_id", "left_semi")
    return m


def build_co_investor_pairs(investments: DataFrame, min_shared: int = 3) -> DataFrame:
    # An investor in fewer than min_shared rounds cannot share min_shared rounds with anyone.
    m = co_investment_edges(investments, min_shared)
    round_company = investments.select("funding_round_id", "funded_object_id").where(
        F.col("funding_round_id").isNotNull()
    ).distinct()
    # pairs inside a round come from a salted self-join, so a very large round is split over tasks
    pairs = salted_self_pairs(m, "funding_round_id", "investor_object_id").select(
        "funding_round_id", F.col("investor_object_id_a").alias("investor_a"),
        F.col("investor_object_id_b").alias("investor_b"))
    shared = pairs.groupBy("investor_a", "investor_b").agg(F.count(F.lit(1)).alias("shared_rounds")).where(
        F.col("shared_rounds") >= min_shared
    )
    companies = (
        pairs.join(shared.select("investor_a", "investor_b"), ["investor_a", "investor_b"], "left_semi")
        .join(round_company, "funding_round_id")
        .groupBy("investor_a", "investor_b")
        .agg(F.count_distinct("funded_object_id").alias("shared_companies"))
    )
    return shared.join(companies, ["investor_a", "investor_b"], "left").select(
        "investor_a", "investor_b", "shared_rounds",
        F.coalesce("shared_companies", F.lit(0)).cast("long").alias("shared_companies"),
    )


def co_investor_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investor pairs that joined at least three of the same rounds."""
    return build_co_investor_pairs(_src(spark, source_dir, "investments"))


# Companies and rounds ---------------------------------------------------------------------------


def build_company_funding_history(rounds: DataFrame) -> DataFrame:
    dated = rounds.where(F.col("funded_at").isNotNull()).select(
        "object_id", "funding_round_id", "funded_at", "funding_round_type",
        "raised_amount_usd",
    )
    out = ordered_running(
        dated,
        partition_by=["object_id"],
        order_by=["funded_at", "funding_round_id"],
        sum_col="raised_amount_usd",
        lag_col="funded_at",
    )
    return out.select(
        "object_id", "funding_round_id", "funded_at", "funding_round_type",
        F.col("_row_number").cast("int").alias("round_number"),
        F.col("_running_sum").cast("decimal(25,2)").alias("cumulative_raised_usd"),
        F.datediff("funded_at", "_lag").cast("int").alias("days_since_previous"),
    )


def company_funding_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each company's dated rounds in order with round number, running total and gap in days."""
    return build_company_funding_history(_src(spark, source_dir, "funding_rounds"))


def build_valuation_step_up(rounds: DataFrame) -> DataFrame:
    dated = rounds.where(F.col("funded_at").isNotNull()).select(
        "object_id", "funding_round_id", "funded_at", "pre_money_valuation_usd", "post_money_valuation_usd",
        F.struct("funding_round_id", "post_money_valuation_usd").alias("_prev"),
    )
    out = ordered_running(dated, ["object_id"], ["funded_at", "funding_round_id"], lag_col="_prev")
    prev_post = F.col("_lag.post_money_valuation_usd")
    step = (F.col("pre_money_valuation_usd").cast("double") / prev_post.cast("double"))
    return out.where(
        F.col("_lag").isNotNull() & (prev_post > 0) & (F.col("pre_money_valuation_usd") > 0)
    ).select(
        "object_id", "funding_round_id",
        F.col("_lag.funding_round_id").alias("previous_round_id"),
        step.alias("step_up"),
        (step < 1).alias("down_round"),
    )


def valuation_step_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valuation change from each company's previous round; down rounds flagged."""
    return build_valuation_step_up(_src(spark, source_dir, "funding_rounds"))


# Stage pairs measured by round_type_progression.
STAGE_PAIRS = [("angel", "series-a"), ("series-a", "series-b"), ("series-b", "series-c+")]


def build_round_type_progression(rounds: DataFrame, pairs=STAGE_PAIRS) -> DataFrame:
    dated = rounds.where(F.col("funded_at").isNotNull() & F.col("object_id").isNotNull())
    types = sorted({t for p in pairs for t in p})
    aggs = []
    for t in types:
        is_t = F.col("funding_round_type") == F.lit(t)
        aggs.append(F.min(F.when(is_t, F.col("funded_at"))).alias(f"first_{t}"))
        aggs.append(F.max(F.when(is_t, F.col("funded_at"))).alias(f"last_{t}"))
    per_company = dated.groupBy("object_id").agg(*aggs)
    rows = []
    for frm, to in pairs:
        has_from = F.col(f"`first_{frm}`").isNotNull()
        progressed = has_from & (F.col(f"`last_{to}`") > F.col(f"`first_{frm}`"))
        rows.append(
            per_company.agg(
                F.count_if(has_from).alias("companies_from"),
                F.count_if(F.coalesce(progressed, F.lit(False))).alias("progressed"),
            ).select(F.lit(frm).alias("from_type"), F.lit(to).alias("to_type"), "*")
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select(
        "from_type", "to_type", "companies_from", "progressed",
        F.when(F.col("companies_from") > 0, F.col("progressed") / F.col("companies_from")).alias("rate"),
    )


def round_type_progression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of companies advancing angel to series-a, series-a to series-b, series-b to series-c+."""
    return build_round_type_progression(_src(spark, source_dir, "funding_rounds"))


def first_round_dates(rounds: DataFrame) -> DataFrame:
    return rounds.where(F.col("funded_at").isNotNull()).groupBy("object_id").agg(
        F.min("funded_at").alias("first_round_date")
    )


def exited_companies(acquisition: DataFrame, ipos: DataFrame) -> DataFrame:
    """Distinct ids of companies that were acquired or went public (any date), with flags."""
    acq = acquisition.select(F.col("acquired_object_id").alias("object_id")).where(F.col("object_id").isNotNull()).distinct()
    pub = ipos.select("object_id").where(F.col("object_id").isNotNull()).distinct()
    return (
        acq.withColumn("acquired", F.lit(True))
        .join(pub.withColumn("went_public", F.lit(True)), "object_id", "full")
        .select(
            "object_id",
            F.coalesce("acquired", F.lit(False)).alias("acquired"),
            F.coalesce("went_public", F.lit(False)).alias("went_public"),
        )
    )


def build_time_to_exit(rounds: DataFrame, acquisition: DataFrame, ipos: DataFrame) -> DataFrame:
    acq = acquisition.select(
        F.col("acquired_object_id").alias("object_id"), F.to_date("acquired_at").alias("d"),
        F.lit(0).alias("rank"), F.lit("acquisition").alias("exit_type"),
    )
    pub = ipos.select(
        "object_id", F.to_date("public_at").alias("d"), F.lit(1).alias("rank"), F.lit("ipo").alias("exit_type")
    )
    events = acq.unionByName(pub).where(F.col("d").isNotNull() & F.col("object_id").isNotNull())
    first_exit = events.groupBy("object_id").agg(F.min(F.struct("d", "rank", "exit_type")).alias("e"))
    return first_round_dates(rounds).join(first_exit, "object_id").select(
        "object_id", "first_round_date",
        F.col("e.d").alias("exit_date"), F.col("e.exit_type").alias("exit_type"),
        F.datediff(F.col("e.d"), F.col("first_round_date")).cast("int").alias("days_to_exit"),
    )


def time_to_exit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from first funding round to the first acquisition or public offering."""
    return build_time_to_exit(
        _src(spark, source_dir, "funding_rounds"), _src(spark, source_dir, "acquisition"), _src(spark, source_dir, "ipos")
    )


def build_exit_cohorts(rounds: DataFrame, acquisition: DataFrame, ipos: DataFrame) -> DataFrame:
    firsts = first_round_dates(rounds).select("object_id", F.year("first_round_date").alias("cohort_year"))
    flagged = firsts.join(exited_companies(acquisition, ipos), "object_id", "left")
    acquired = F.coalesce(F.col("acquired"), F.lit(False))
    public = F.coalesce(F.col("went_public"), F.lit(False))
    return flagged.groupBy("cohort_year").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(acquired).alias("acquired"),
        F.count_if(public).alias("went_public"),
        F.count_if(acquired | public).alias("exited"),
    ).select(
        F.col("cohort_year").cast("int"), "companies", "acquired", "went_public", "exited",
        (F.col("exited") / F.col("companies")).alias("exit_rate"),
    )


def exit_cohorts_by_first_round_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exit outcomes of companies grouped by the year of their first round."""
    return build_exit_cohorts(
        _src(spark, source_dir, "funding_rounds"), _src(spark, source_dir, "acquisition"), _src(spark, source_dir, "ipos")
    )


def build_investor_portfolio_exits(investments: DataFrame, acquisition: DataFrame, ipos: DataFrame) -> DataFrame:
    portfolio = investments.select("investor_object_id", F.col("funded_object_id").alias("object_id")).distinct()
    exited = exited_companies(acquisition, ipos).select("object_id", F.lit(True).alias("exited"))
    flagged = portfolio.join(exited, "object_id", "left")
    return flagged.groupBy("investor_object_id").agg(
        F.count("object_id").alias("portfolio_companies"),
        F.count_if(F.coalesce("exited", F.lit(False))).alias("exited_companies"),
    ).select(
        "investor_object_id", "portfolio_companies", "exited_companies",
        F.try_divide("exited_companies", "portfolio_companies").alias("exit_rate"),
    )


def investor_portfolio_exits(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each investor, how many of its portfolio companies exited."""
    return build_investor_portfolio_exits(
        _src(spark, source_dir, "investments"), _src(spark, source_dir, "acquisition"), _src(spark, source_dir, "ipos")
    )


def build_acquirer_league_table(acquisition: DataFrame) -> DataFrame:
    per = acquisition.groupBy("acquiring_object_id").agg(
        F.count(F.lit(1)).alias("acquisitions"),
        F.count_distinct("acquired_object_id").alias("distinct_targets"),
        F.count_if(F.col("price_amount") > 0).alias("priced_deals"),
        F.sum(to_usd("price_amount", "price_currency_code")).cast("decimal(28,2)").alias("total_price_usd"),
        F.min("acquired_at").alias("first_acquired_at"),
        F.max("acquired_at").alias("last_acquired_at"),
    )
    ranked = assign_surrogate_key(
        per, "_rank",
        [F.col("acquisitions").desc(), F.col("total_price_usd").desc_nulls_last(), F.col("acquiring_object_id").asc_nulls_first()],
    )
    return ranked.select(
        "acquiring_object_id", F.col("_rank").cast("int").alias("rank"), "acquisitions", "distinct_targets",
        "priced_deals", "total_price_usd", "first_acquired_at", "last_acquired_at",
    )


def acquirer_league_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acquirers ranked by number, then value, of acquisitions."""
    return build_acquirer_league_table(_src(spark, source_dir, "acquisition"))


def build_ipo_year_summary(ipos: DataFrame) -> DataFrame:
    return ipos.groupBy(F.year("public_at").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("offerings"),
        F.count_if(F.col("valuation_amount") > 0).alias("priced"),
        F.sum(to_usd("valuation_amount", "valuation_currency_code")).cast("decimal(28,2)").alias("valuation_usd"),
        F.sum(to_usd("raised_amount", "raised_currency_code")).cast("decimal(28,2)").alias("raised_usd"),
    )


def ipo_year_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Public offerings per year with priced counts and US-dollar totals."""
    return build_ipo_year_summary(_src(spark, source_dir, "ipos"))


def exact_percentiles(df: DataFrame, group_col: str, value_col: str, tiebreak: str, percentiles: dict) -> DataFrame:
    """Nearest-rank percentiles per group without gathering a group into one task.

    Rows get a dense global position in (group, value, tiebreak) order; each
    group's first position and size give the position of every requested
    rank, which is fetched with an equi-join on the position.
    """
    ranked = assign_surrogate_key(
        df.select(group_col, value_col, tiebreak), "_pos", [group_col, value_col, tiebreak]
    )
    sizes = ranked.groupBy(group_col).agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"), F.max(value_col).alias("_max")
    )
    out = sizes
    for name, p in percentiles.items():
        target = sizes.select(
            F.col(group_col).alias("_g"), (F.col("_start") + F.ceil(F.lit(p) * F.col("_n")).cast("long") - 1).alias("_pos")
        )
        picked = target.join(ranked.select("_pos", F.col(value_col).alias(name)), "_pos").drop("_pos")
        # NULL-safe: a NULL group is a group of its own
        out = out.join(picked, out[group_col].eqNullSafe(picked["_g"]), "left").drop("_g")
    return out


def build_round_size_percentiles(rounds: DataFrame) -> DataFrame:
    positive = rounds.where(F.col("raised_amount_usd") > 0)
    stats = exact_percentiles(
        positive, "funding_round_type", "raised_amount_usd", "funding_round_id", {"p50": 0.5, "p90": 0.9}
    )
    return stats.select(
        "funding_round_type", F.col("_n").alias("rounds"), "p50", "p90", F.col("_max").alias("max_usd")
    )


def round_size_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of round size per round type."""
    return build_round_size_percentiles(_src(spark, source_dir, "funding_rounds"))


def office_countries(company: DataFrame) -> DataFrame:
    """Distinct (object_id, cleaned country code) of every office."""
    return company.select("object_id", upper_code("country_code").alias("country_code")).where(
        F.col("object_id").isNotNull()
    ).distinct()


def build_country_funding_summary(rounds: DataFrame, company: DataFrame) -> DataFrame:
    dated = rounds.where(F.col("funded_at").isNotNull()).select(
        "funding_round_id", "object_id", F.year("funded_at").cast("int").alias("year"), "raised_amount_usd"
    )
    located = dated.join(office_countries(company), "object_id", "left")
    return located.groupBy("country_code", "year").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_distinct("object_id").alias("companies"),
        F.sum("raised_amount_usd").cast("decimal(28,2)").alias("raised_usd"),
    )


def country_funding_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funding per country of the funded company's office and per year."""
    return build_country_funding_summary(_src(spark, source_dir, "funding_rounds"), _src(spark, source_dir, "company"))


def build_funding_subtotals(rounds: DataFrame, company: DataFrame, investments: DataFrame) -> DataFrame:
    """Rounds, companies, investors and money for every subset of country, round type and year.

    Rounds and their investors are rows of one table, each with its own measures, so that one aggregation counts both and
    no round is repeated by its investors. Rounds of companies in several countries are repeated only for the rows that
    are split by country.
    """
    keys = ["country_code", "funding_round_type", "year"]
    r = rounds.select("funding_round_id", "object_id", "funding_round_type", F.year("funded_at").alias("year"), "raised_amount_usd")
    investors = investments.select("funding_round_id", "investor_object_id").where("investor_object_id IS NOT NULL").distinct()
    facts = r.select("object_id", *keys[1:], "raised_amount_usd", F.lit(1).alias("round"), F.col("object_id").alias("company"), F.lit(None).cast("string").alias("investor"))
    facts = facts.unionByName(r.join(investors, "funding_round_id").select(
        "object_id", *keys[1:], F.col("investor_object_id").alias("investor")), allowMissingColumns=True)

    def subtotals(rows: DataFrame, always: list[str]) -> DataFrame:
        sets = [always + more for more in (keys[1:], keys[1:2], keys[2:], [])]
        return rows.groupingSets([[F.col(c) for c in s] for s in sets], *always, *keys[1:]).agg(
            *[(F.grouping(c) == 0).alias(f"by_{c}") for c in always + keys[1:]],
            F.count("round").alias("rounds"), F.count_distinct("company").alias("companies"), F.count_distinct("investor").alias("investors"),
            F.sum("raised_amount_usd").cast("decimal(28,2)").alias("raised_usd"))

    split = subtotals(facts.join(office_countries(company), "object_id", "left"), keys[:1])
    whole = subtotals(facts, []).withColumn("country_code", F.lit(None).cast("string")).withColumn("by_country_code", F.lit(False))
    return split.unionByName(whole).select(
        F.col("by_country_code").alias("by_country"), F.col("by_funding_round_type").alias("by_type"), "by_year", *keys, "rounds", "companies", "investors", "raised_usd")


def funding_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funding by country, round type and year, with every subtotal and the grand total."""
    return build_funding_subtotals(*[_src(spark, source_dir, n) for n in ("funding_rounds", "company", "investments")])


def entity_country(company: DataFrame) -> DataFrame:
    """One country per entity when all its offices name the same non-NULL code, else NULL."""
    codes = company.select("object_id", upper_code("country_code").alias("c")).where(F.col("object_id").isNotNull())
    return codes.groupBy("object_id").agg(
        F.when((F.count_if(F.col("c").isNull()) == 0) & (F.min("c") == F.max("c")), F.min("c")).alias("country")
    )


def build_cross_border_share(investments: DataFrame, rounds: DataFrame, company: DataFrame) -> DataFrame:
    years = rounds.where(F.col("funded_at").isNotNull()).select("funding_round_id", F.year("funded_at").alias("year"))
    countries = entity_country(company)
    inv = investments.select("funding_round_id", "funded_object_id", "investor_object_id").join(years, "funding_round_id")
    inv = inv.join(
        countries.select(F.col("object_id").alias("investor_object_id"), F.col("country").alias("investor_country")),
        "investor_object_id", "left",
    ).join(
        countries.select(F.col("object_id").alias("funded_object_id"), F.col("country").alias("company_country")),
        "funded_object_id", "left",
    )
    known = F.col("investor_country").isNotNull() & F.col("company_country").isNotNull()
    return inv.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count_if(known).alias("known"),
        F.count_if(known & (F.col("investor_country") != F.col("company_country"))).alias("cross_border"),
    ).select("year", "known", "cross_border",
             F.when(F.col("known") > 0, F.col("cross_border") / F.col("known")).alias("share"))


def cross_border_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of investments per year where investor and company sit in different countries."""
    return build_cross_border_share(
        _src(spark, source_dir, "investments"), _src(spark, source_dir, "funding_rounds"), _src(spark, source_dir, "company")
    )


# People and roles -------------------------------------------------------------------------------


def _is_past_norm():
    return lower_trim("is_past")


def build_person_career_summary(relationships: DataFrame, people: DataFrame) -> DataFrame:
    rows = relationships.distinct()
    per = rows.groupBy("person_object_id").agg(
        F.count_distinct("relationship_id").alias("roles"),
        F.count_distinct("relationship_object_id").alias("organisations"),
        F.count_distinct(F.when(_is_past_norm() == "false", F.col("relationship_id"))).alias("current_roles"),
        F.min(strict_date("start_at")).alias("earliest_start"),
    )
    known = people.select(F.col("object_id").alias("person_object_id")).where(F.col("person_object_id").isNotNull()).distinct()
    return per.join(known.withColumn("known_person", F.lit(True)), "person_object_id", "left").select(
        "person_object_id", "roles", "organisations", "current_roles", "earliest_start",
        F.coalesce("known_person", F.lit(False)).alias("known_person"),
    )


def person_career_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roles, organisations, current roles and earliest start of each person."""
    return build_person_career_summary(_src(spark, source_dir, "relationships"), _src(spark, source_dir, "people"))


def build_serial_founders(relationships: DataFrame, min_orgs: int = 2) -> DataFrame:
    founders = relationships.distinct().where(F.lower(F.col("title")).contains("founder"))
    return founders.groupBy("person_object_id").agg(
        F.count_distinct("relationship_object_id").alias("founded_organisations"),
        F.min(strict_date("start_at")).alias("first_start"),
    ).where(F.col("founded_organisations") >= min_orgs)


def serial_founders(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with founder roles at two or more organisations."""
    return build_serial_founders(_src(spark, source_dir, "relationships"))


def build_company_headcount_current(relationships: DataFrame) -> DataFrame:
    rows = relationships.distinct()
    return rows.groupBy("relationship_object_id").agg(
        F.count_distinct("person_object_id").alias("total_people"),
        F.count_distinct(F.when(_is_past_norm() == "false", F.col("person_object_id"))).alias("current_people"),
        F.count_distinct(F.when(_is_past_norm() == "true", F.col("person_object_id"))).alias("past_people"),
    )


def company_headcount_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current and past people per organisation."""
    return build_company_headcount_current(_src(spark, source_dir, "relationships"))


def build_board_interlocks(relationships: DataFrame, min_shared: int = 2) -> DataFrame:
    current = relationships.where(_is_past_norm() == "false").select(
        "relationship_object_id", "person_object_id"
    ).where(F.col("relationship_object_id").isNotNull() & F.col("person_object_id").isNotNull()).distinct()
    # Prune: an organisation needs min_shared current people, a person two organisations.
    orgs = current.groupBy("relationship_object_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shared)
    persons = current.groupBy("person_object_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    m = current.join(orgs.select("relationship_object_id"), "relationship_object_id", "left_semi").join(
        persons.select("person_object_id"), "person_object_id", "left_semi"
    )
    pairs = salted_self_pairs(m, "person_object_id", "relationship_object_id").select(
        "person_object_id", F.col("relationship_object_id_a").alias("org_a"),
        F.col("relationship_object_id_b").alias("org_b"))
    return (
        pairs.groupBy("org_a", "org_b")
        .agg(F.count(F.lit(1)).alias("shared_people"))
        .where(F.col("shared_people") >= min_shared)
    )


def board_interlocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Organisation pairs sharing at least two people in current roles."""
    return build_board_interlocks(_src(spark, source_dir, "relationships"))


# Milestones and acquisitions --------------------------------------------------------------------


def latest_revision(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version_col`` (ties to the greatest row)."""
    others = [c for c in df.columns if c not in (key, version_col)]
    best = df.groupBy(key).agg(F.max(F.struct(version_col, *others)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in [version_col] + others]).select(df.columns)


def build_milestone_monthly_counts(milestones: DataFrame) -> DataFrame:
    latest = latest_revision(milestones, "milestone_id", "updated_at")
    dated = latest.where(strict_date("milestone_at").isNotNull())
    return dated.groupBy(F.substring("milestone_at", 1, 7).alias("month"), "milestone_code").agg(
        F.count_distinct("milestone_id").alias("milestones"),
        F.count_distinct("object_id").alias("companies"),
    )


def milestone_monthly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct milestones per month and code, each in its latest revision."""
    return build_milestone_monthly_counts(_src(spark, source_dir, "milestones"))


def build_acquisition_chains(acquisition: DataFrame) -> DataFrame:
    valid = acquisition.where(
        F.col("acquired_at").isNotNull() & (F.col("acquiring_object_id") != F.col("acquired_object_id"))
    ).select("acquisition_id", "acquiring_object_id", "acquired_object_id", "acquired_at")
    outer = valid.select(
        F.col("acquisition_id").alias("outer_acquisition_id"), F.col("acquiring_object_id").alias("top_acquirer"),
        F.col("acquired_object_id").alias("middle"), F.col("acquired_at").alias("middle_acquired_at"),
    )
    inner = valid.select(
        F.col("acquisition_id").alias("inner_acquisition_id"), F.col("acquiring_object_id").alias("middle"),
        F.col("acquired_object_id").alias("target"), F.col("acquired_at").alias("target_acquired_at"),
    )
    return outer.join(inner, "middle").where(F.col("target_acquired_at") < F.col("middle_acquired_at")).select(
        "outer_acquisition_id", "inner_acquisition_id", "top_acquirer", "middle", "target",
        "middle_acquired_at", "target_acquired_at",
    )


def acquisition_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two-step chains: a company bought another and was itself bought later."""
    return build_acquisition_chains(_src(spark, source_dir, "acquisition"))


# Reports added beyond the warehouse's first set ----------------------------------------------------


def build_investor_follow_on_rate(investments: DataFrame) -> DataFrame:
    held = investments.select("investor_object_id", "funded_object_id", "funding_round_id").where(
        F.col("investor_object_id").isNotNull() & F.col("funded_object_id").isNotNull()
        & F.col("funding_round_id").isNotNull()
    ).distinct()
    per_company = held.groupBy("investor_object_id", "funded_object_id").agg(F.count(F.lit(1)).alias("rounds"))
    return per_company.groupBy("investor_object_id").agg(
        F.count(F.lit(1)).alias("portfolio_companies"),
        F.count_if(F.col("rounds") >= 2).alias("follow_on_companies"),
    ).select("investor_object_id", "portfolio_companies", "follow_on_companies",
             (F.col("follow_on_companies") / F.col("portfolio_companies")).alias("follow_on_rate"))


def investor_follow_on_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per investor: portfolio companies, those where it joined two or more rounds, and the share."""
    return build_investor_follow_on_rate(_src(spark, source_dir, "investments"))


def build_round_gap_by_type(rounds: DataFrame) -> DataFrame:
    history = build_company_funding_history(rounds).where(F.col("days_since_previous").isNotNull())
    stats = exact_percentiles(history, "funding_round_type", "days_since_previous", "funding_round_id", {"p50_days": 0.5})
    means = history.groupBy("funding_round_type").agg(F.avg("days_since_previous").alias("mean_days"))
    return stats.join(means, stats["funding_round_type"].eqNullSafe(means["funding_round_type"])).select(
        stats["funding_round_type"], F.col("_n").alias("rounds_with_previous"), F.col("p50_days").cast("int"),
        "mean_days",
    )


def round_gap_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days since a company's previous round, per type of the later round: count, exact median and mean."""
    return build_round_gap_by_type(_src(spark, source_dir, "funding_rounds"))


def build_investor_exit_multiples(investments: DataFrame, rounds: DataFrame, acquisition: DataFrame, ipos: DataFrame) -> DataFrame:
    """Per investor, exit value over the valuation of the round it joined: deals, exact median, and those below 1.

    A company's exit is its first dated acquisition or offering. Later dilution is ignored.
    """
    none = F.lit(None)
    bought = acquisition.select(
        F.col("acquired_object_id").alias("object_id"), F.to_date("acquired_at").alias("d"), F.lit(0).alias("rank"),
        "acquisition_id", none.cast("string").alias("ipo_id"), to_usd("price_amount", "price_currency_code").alias("value"))
    offered = ipos.select(
        "object_id", F.to_date("public_at").alias("d"), F.lit(1).alias("rank"), none.cast("long").alias("acquisition_id"), "ipo_id",
        to_usd("valuation_amount", "valuation_currency_code").alias("value"))
    events = bought.unionByName(offered).where("d is not null and object_id is not null")
    exits = events.groupBy("object_id").agg(F.min(F.struct("d", "rank", "acquisition_id", "ipo_id", "value")).alias("exit"))
    valued = rounds.where("post_money_valuation_usd > 0").join(exits, "object_id").where("exit.value > 0 and funded_at <= exit.d").select(
        "funding_round_id", (F.col("exit.value").cast("double") / F.col("post_money_valuation_usd").cast("double")).alias("multiple"))
    deals = investments.select("investor_object_id", "funding_round_id").distinct().join(valued, "funding_round_id")
    stats = exact_percentiles(deals, "investor_object_id", "multiple", "funding_round_id", {"median_multiple": 0.5})
    losses = deals.groupBy(F.col("investor_object_id").alias("_investor")).agg(F.count_if(F.col("multiple") < 1).alias("losing_deals"))
    return stats.join(losses, F.col("investor_object_id").eqNullSafe(F.col("_investor"))).select(
        "investor_object_id", F.col("_n").alias("valued_deals"), "median_multiple", "losing_deals")


def investor_exit_multiples(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each investor's deals paid off when the companies exited."""
    return build_investor_exit_multiples(*[_src(spark, source_dir, n) for n in ("investments", "funding_rounds", "acquisition", "ipos")])
