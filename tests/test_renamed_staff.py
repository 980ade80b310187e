"""Renamed accounts found again, with renames made up on top of a directory export."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from tidemark.operators.people import one_to_one
from tidemark.plans.changes import renamed_staff
from tidemark.plans.directory import BASE_DN, MAIL_DOMAIN
from tidemark.operators.directory import directory_users
from tidemark.functions.text import name_key


def test_made_up_renames_are_found(spark, data_dir, tmp_path):
    source, root = f"{data_dir}/sf0.01", str(tmp_path)
    entries = spark.read.parquet(f"{source}/dir_entries.parquet")
    prior = spark.read.parquet(f"{source}/dir_entries_prior.parquet")
    shutil.copyfile(f"{source}/dir_entries_prior.parquet", os.path.join(root, "dir_entries_prior.parquet"))
    account = F.col("sAMAccountName")
    staff = lambda e: directory_users(e, BASE_DN, MAIL_DOMAIN).select(name_key(F.col("Account")).alias("k")).distinct()
    both = {r.k for r in staff(entries).join(staff(prior), "k").collect() if r.k}
    renamed = set(sorted(both)[::12])
    hit = F.coalesce(name_key(account).isin(*renamed), F.lit(False))
    new = F.concat(F.lit("zz"), F.md5(name_key(account)))
    changes = {
        "sAMAccountName": new, "sn": new, "displayName": new, "mail": F.concat(new, F.lit(f"@{MAIL_DOMAIN}")), "userPrincipalName": new,
        "cn": new, "distinguishedName": F.concat(F.lit("CN="), new, F.lit(f",OU=Staff,{BASE_DN}")), "employeeID": F.lit(None).cast("string"),
    }
    keys = entries.select(name_key(account).alias("k"), F.md5(name_key(account)).alias("m")).distinct().collect()
    entries.select(*[F.when(hit, changes[c]).otherwise(F.col(c)).alias(c) if c in changes else F.col(c) for c in entries.columns]).write.parquet(f"{root}/dir_entries.parquet")
    want = {(r.k, f"zz{r.m}") for r in keys if r.k in renamed}
    out = renamed_staff(spark, root).collect()
    got = {(r.old_account, r.new_account) for r in out}
    assert len(want) > 30 and len(got & want) >= 0.9 * len(want) and len(got - want) <= 0.05 * len(got)
    assert len({o for o, _ in got}) == len({n for _, n in got}) == len(out)
    assert renamed_staff(spark, source).count() <= 1


def test_nobody_is_in_two_pairs(spark):
    pairs = spark.createDataFrame([("a", "x", 0.9), ("a", "y", 0.95), ("b", "y", 0.99), ("c", "x", 0.9), ("d", "z", 0.9)], "old string, new string, score double")
    assert sorted(map(tuple, one_to_one(pairs).collect())) == [("a", "x", 0.9), ("b", "y", 0.99), ("d", "z", 0.9)]
