-- Per drive, its latest reading: greatest date, ingest_ts, failure; least model; greatest smart_194_raw, smart_9_raw.
WITH r AS (
  SELECT serial_number, date, model, failure, smart_9_raw, smart_194_raw, ingest_ts,
         row_number() OVER (PARTITION BY serial_number
                            ORDER BY date DESC, ingest_ts DESC, failure DESC NULLS LAST, model ASC,
                                     smart_194_raw DESC NULLS LAST, smart_9_raw DESC NULLS LAST) AS rn
  FROM drive_days
)
SELECT serial_number, date, model, failure, smart_9_raw, smart_194_raw, ingest_ts FROM r WHERE rn = 1
