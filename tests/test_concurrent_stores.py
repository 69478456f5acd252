"""Several writers of one store, writes that stop midway, and batches sent again."""

import os

import pytest
from pyspark.sql import types as T

from cohortlens import schemas as S
from cohortlens.sources import  results
from cohortlens.sources.tables import load


def test_merge_statements():
    merge, clear = results.merge_statements("scores", "staged", ["id", "at", "n", "p"], ["id"], ["at", "n"])
    assert merge == (
        'MERGE INTO "scores" AS t USING (SELECT "id", "at", "n", "p" FROM (SELECT "id", "at", "n", "p", ROW_NUMBER() OVER (PARTITION BY "id"'
        ' ORDER BY "at" DESC, "n" DESC) AS place FROM "staged" WHERE "batch_id" = ?) AS b WHERE place = 1) AS s ON t."id" = s."id"'
        ' WHEN MATCHED AND ((s."at" > t."at") OR (s."at" = t."at" AND s."n" > t."n")) THEN UPDATE SET "at" = s."at", "n" = s."n", "p" = s."p"'
        ' WHEN NOT MATCHED THEN INSERT ("id", "at", "n", "p") VALUES (s."id", s."at", s."n", s."p")')
    assert clear == 'DELETE FROM "staged" WHERE "batch_id" = ?'
