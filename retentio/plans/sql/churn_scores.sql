WITH
-- include: model
SELECT * EXCLUDE (p) FROM scored
