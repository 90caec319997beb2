SELECT *
FROM (SELECT series_id,
             unnest(['series_name', 'native_frequency', 'units', 'seasonal_adjustment']) AS attribute,
             unnest([c.series_name, c.native_frequency, c.units, c.seasonal_adjustment]) AS catalog_value,
             unnest([m.metric_name, m.native_frequency, m.units, m.seasonal_adjustment]) AS source_value
      FROM series_catalog c JOIN ${series_metadata} m USING (series_id))
WHERE lower(trim(coalesce(catalog_value, ''), ' ')) <> lower(trim(coalesce(source_value, ''), ' '))
