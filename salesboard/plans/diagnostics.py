"""Checks of the feed, the roster and the rate lookup that explain why
report figures move: invalid payments, unattributed sales, near-miss phones,
conflicting keys, names spelled several ways and broken hierarchy links.

Every check is a distributed aggregate; payment-level checks first reduce the
feed per seller phone, so joins with the roster see one row per phone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesboard.config import TAX_PRESETS, ReportConfig
from salesboard.functions.money import tax_divisor
from salesboard.functions.text import fold, normalize_phone, trimmed_fold
from salesboard.operators.attribution import is_manager_title


def _check_rows(counts: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into (check, failing_rows) rows."""
    pairs = ", ".join(f"'{n}', CAST(coalesce(`{n}`, 0) AS BIGINT)" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) AS (check, failing_rows)")


def staff_phones(staff: DataFrame) -> DataFrame:
    return staff.select("phone").where(F.col("phone").isNotNull()).distinct()


def payments_quality_checks(payments: DataFrame, staff: DataFrame) -> DataFrame:
    """Failing row counts of ten validation rules over every delivered
    payment row, repeats counted; all ten rules always present."""
    amount = F.col("amount")
    flags = payments.agg(
        F.count(F.when(F.col("paid_at").isNull(), 1)).alias("null_paid_at"),
        F.count(F.when(F.year("paid_at") < 2000, 1)).alias("paid_before_2000"),
        F.count(F.when(amount.isNull(), 1)).alias("null_amount"),
        F.count(F.when(amount < 0, 1)).alias("negative_amount"),
        F.count(F.when(amount == 0, 1)).alias("zero_amount"),
        F.count(F.when(amount != F.floor(amount), 1)).alias("fractional_amount"),
        F.count(F.when(F.col("seller_phone").isNull(), 1)).alias("null_seller_phone"),
        F.count(F.when(F.col("product").isNull(), 1)).alias("null_product"),
    )
    base = _check_rows(flags, [
        "null_paid_at", "paid_before_2000", "null_amount", "negative_amount", "zero_amount",
        "fractional_amount", "null_seller_phone", "null_product",
    ])
    per_phone = payments.where(F.col("seller_phone").isNotNull()).groupBy("seller_phone").agg(
        F.count(F.lit(1)).alias("n")
    )
    unknown = per_phone.join(staff_phones(staff), per_phone["seller_phone"] == F.col("phone"), "left_anti")
    unknown = _check_rows(unknown.agg(F.sum("n").alias("unknown_seller_phone")), ["unknown_seller_phone"])
    # Rows equal in (payment_id, loaded_at) are copies of one delivery, so
    # distinct rows are distinct (payment_id, loaded_at) pairs: only those two
    # columns are shuffled, not whole rows.
    copies = payments.groupBy("payment_id", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    repeated = _check_rows(copies.agg(F.sum(F.col("n") - 1).alias("repeated_row")), ["repeated_row"])
    return base.unionByName(unknown).unionByName(repeated)


def staff_quality_checks(staff: DataFrame, marker: str = "BDM") -> DataFrame:
    """Failing roster row counts of the rules that silently change report
    figures; every rule always present."""
    flags = staff.agg(
        F.count(F.when(F.col("phone").isNull(), 1)).alias("null_phone"),
        F.count(F.when(
            (F.col("code") != F.trim("code")) | (F.col("name") != F.trim("name"))
            | (F.col("manager") != F.trim("manager")), 1)).alias("padded_text"),
        F.count(F.when(F.col("started_at").isNull(), 1)).alias("null_started_at"),
        F.count(F.when(F.col("director") == F.lit("0"), 1)).alias("zero_director"),
        F.count(F.when(F.col("director").isNull(), 1)).alias("null_director"),
    )
    base = _check_rows(flags, ["null_phone", "padded_text", "null_started_at", "zero_director", "null_director"])
    phones = staff.where(F.col("phone").isNotNull()).groupBy("phone").agg(F.count(F.lit(1)).alias("n"))
    shared = _check_rows(phones.agg(F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("shared_phone")),
                         ["shared_phone"])
    codes = staff.groupBy(F.trim("code").alias("c")).agg(F.count(F.lit(1)).alias("n"))
    repeated = _check_rows(codes.agg(F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("repeated_code")),
                           ["repeated_code"])
    names = staff.where(is_manager_title(marker)).select(F.col("name").alias("_mname")).distinct()
    managers = staff.where(F.col("manager").isNotNull()).groupBy("manager").agg(F.count(F.lit(1)).alias("n"))
    unknown = managers.join(names, managers["manager"] == names["_mname"], "left_anti")
    unknown = _check_rows(unknown.agg(F.sum("n").alias("unknown_manager")), ["unknown_manager"])
    return base.unionByName(shared).unionByName(repeated).unionByName(unknown)


def rates_conflicts(rates: DataFrame) -> DataFrame:
    """Insurer and product pairs (folded) with more than one rates row."""
    return (
        rates.groupBy(fold("provider").alias("provider_key"), fold("product").alias("product_key"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("bonus_rate").alias("distinct_bonus"),
            F.count_distinct("conversion_rate").alias("distinct_conversion"),
        )
        .where(F.col("rows") >= 2)
    )


def roster_key_conflicts(staff: DataFrame) -> DataFrame:
    """Trimmed codes and phones found on more than one roster row, whether
    those rows are identical copies, and how many names they carry."""
    row = F.struct(F.trim("code"), *[F.col(c) for c in staff.columns if c != "code"])

    def conflicts(kind: str, value) -> DataFrame:
        keyed = staff.withColumn("value", value).where(F.col("value").isNotNull())
        return keyed.groupBy("value").agg(
            F.count(F.lit(1)).alias("rows"),
            (F.count_distinct(row) == 1).alias("identical"),
            F.count_distinct("name").alias("names"),
        ).where(F.col("rows") >= 2).select(F.lit(kind).alias("kind"), "value", "rows", "identical", "names")

    return conflicts("code", F.trim("code")).unionByName(conflicts("phone", F.col("phone")))


def unattributed_payments(payments: DataFrame, staff: DataFrame) -> DataFrame:
    """Per paid month, payments whose seller phone matches no roster phone
    (or is NULL), against all payments of the month."""
    month = F.trunc(F.col("paid_at").cast("date"), "month")
    per_phone = payments.groupBy("seller_phone", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    phones = staff_phones(staff).withColumn("known", F.lit(True))
    joined = per_phone.join(phones, per_phone["seller_phone"] == phones["phone"], "left")
    lost = F.col("known").isNull()
    out = joined.groupBy("month").agg(
        F.sum(F.when(lost, F.col("n")).otherwise(0)).alias("unattributed_rows"),
        F.sum(F.when(lost, F.col("amount"))).cast("decimal(30,2)").alias("unattributed_amount"),
        F.sum("n").alias("total_rows"),
    )
    return out.where(F.col("unattributed_rows") > 0).select(
        "month", "unattributed_rows", "unattributed_amount", "total_rows"
    )


def seller_phone_near_misses(payments: DataFrame, staff: DataFrame) -> DataFrame:
    """Seller phones that match no roster phone as written but exactly one
    person once normalised."""
    per_phone = payments.where(F.col("seller_phone").isNotNull()).groupBy("seller_phone").agg(
        F.count(F.lit(1)).alias("payment_rows")
    )
    unknown = per_phone.join(staff_phones(staff), per_phone["seller_phone"] == F.col("phone"), "left_anti")
    unknown = unknown.withColumn("norm", normalize_phone(F.col("seller_phone")))
    people = staff.where(F.col("phone").isNotNull()).groupBy(normalize_phone(F.col("phone")).alias("_norm")).agg(
        F.count_distinct("code").alias("codes"), F.min("phone").alias("matched_phone"), F.min("code").alias("code")
    ).where(F.col("codes") == 1)
    return unknown.join(people, unknown["norm"] == people["_norm"], "inner").select(
        "seller_phone", "matched_phone", "code", "payment_rows"
    )


def product_tax_rules(payments: DataFrame) -> DataFrame:
    """Each product name sold with the tax divisor of every report preset."""
    products = payments.groupBy("product").agg(F.count(F.lit(1)).alias("rows"))
    key = fold("product")
    out = products.select(
        "product",
        *[tax_divisor(key, TAX_PRESETS[p]).alias(f"{p}_divisor") for p in ("agent", "manager", "director")],
        "rows",
    )
    differs = ~((F.col("agent_divisor") == F.col("manager_divisor")) & (F.col("manager_divisor") == F.col("director_divisor")))
    return out.select("product", "agent_divisor", "manager_divisor", "director_divisor",
                      differs.alias("differs"), "rows")


def name_spelling_variants(staff: DataFrame) -> DataFrame:
    """Manager and staff names written in more than one way (case, accents,
    spaces or Unicode form) that fold to the same trimmed key."""
    values = staff.select(F.explode(F.array("name", "manager")).alias("value")).where(F.col("value").isNotNull())
    spellings = values.groupBy(trimmed_fold("value").alias("name_key")).agg(
        F.count_distinct("value").alias("spellings"), F.min("value").alias("_first")
    ).where(F.col("spellings") >= 2)
    keys_per_row = staff.select(
        F.explode(F.array_distinct(F.array(trimmed_fold("name"), trimmed_fold("manager")))).alias("_key")
    ).where(F.col("_key").isNotNull())
    rows = keys_per_row.groupBy("_key").agg(F.count(F.lit(1)).alias("rows"))
    managers = staff.where(F.col("manager").isNotNull()).groupBy(F.col("manager").alias("_m")).agg(
        F.count(F.lit(1)).alias("exact_manager_rows")
    )
    out = spellings.join(rows, spellings["name_key"] == rows["_key"], "left")
    out = out.join(managers, out["_first"] == managers["_m"], "left")
    return out.select(
        "name_key", "spellings", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("exact_manager_rows", F.lit(0)).alias("exact_manager_rows"),
    )


def unmatched_manager_names(staff: DataFrame, marker: str = "BDM") -> DataFrame:
    """Manager values that name no manager exactly, with the number of rows
    carrying them and whether a manager matches after folding."""
    names = staff.where(is_manager_title(marker)).select("name").where(F.col("name").isNotNull())
    exact = names.select(F.col("name").alias("_exact")).distinct()
    loose = names.select(trimmed_fold("name").alias("_loose")).distinct()
    values = staff.where(F.col("manager").isNotNull()).groupBy("manager").agg(F.count(F.lit(1)).alias("agents"))
    unmatched = values.join(exact, values["manager"] == exact["_exact"], "left_anti")
    out = unmatched.join(loose, trimmed_fold(unmatched["manager"]) == loose["_loose"], "left")
    return out.select("manager", "agents", F.col("_loose").isNotNull().alias("loose_match"))


def managers_without_reports(staff: DataFrame, cfg: ReportConfig | None = None, marker: str = "BDM") -> DataFrame:
    """Managers missing from the manager report, and why: nobody names them
    exactly (``no_reports``) or they have no director (``no_director``)."""
    sentinel = cfg.no_director if cfg else "0"
    managers = staff.where(is_manager_title(marker)).select("code", "name", "director").distinct()
    named = staff.select(F.col("manager").alias("_named")).where(F.col("_named").isNotNull()).distinct()
    joined = managers.join(named, managers["name"] == named["_named"], "left")
    reason = (
        F.when(F.col("_named").isNull(), F.lit("no_reports"))
        .when(F.col("director").isNull() | (F.col("director") == F.lit(sentinel)), F.lit("no_director"))
    )
    return joined.select("code", "name", "director", reason.alias("reason")).where(F.col("reason").isNotNull())


def director_split_teams(staff: DataFrame, marker: str = "BDM") -> DataFrame:
    """Agents whose own director differs (folded, NULL as a value) from the
    director of the manager they name."""
    agents = staff.where(F.col("manager").isNotNull()).select("code", "manager", F.col("director").alias("agent_director"))
    managers = staff.where(is_manager_title(marker)).select(
        F.col("name").alias("manager_name"), F.col("director").alias("manager_director")
    )
    pairs = agents.join(managers, agents["manager"] == managers["manager_name"], "inner")
    differs = ~fold("agent_director").eqNullSafe(fold("manager_director"))
    return pairs.where(differs).select("code", "agent_director", "manager_name", "manager_director")
