WITH
-- include: features
SELECT * FROM features
