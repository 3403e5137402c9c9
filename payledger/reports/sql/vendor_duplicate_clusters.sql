-- uses: vendor_spellings
WITH RECURSIVE links(here, there) AS (
  SELECT a.vendor_key, b.vendor_key FROM vendor_spellings a JOIN vendor_spellings b USING (id)
  UNION SELECT a.vendor_key, b.vendor_key FROM vendor_spellings a JOIN vendor_spellings b USING (name)
), reached(vendor_key, other) AS (
  SELECT vendor_key, vendor_key FROM vendor_spellings
  UNION SELECT vendor_key, there FROM reached JOIN links ON here = other
)
SELECT vendor_key, min(other) AS cluster_key, count(*) AS cluster_size FROM reached GROUP BY vendor_key
