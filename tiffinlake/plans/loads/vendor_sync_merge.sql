-- uses: vendor_changes, vendor_versions
SELECT version.* EXCLUDE (go_live_date, ingested_at), change.change_type,
       if(version.valid_from = change.valid_from, 'INSERTED', 'CLOSED') AS merge_action
FROM vendor_versions AS version
JOIN vendor_changes AS change
  ON change.vendor_id = version.vendor_id AND change.valid_from IN (version.valid_from, version.valid_to)
WHERE change.valid_from = (SELECT max(ingested_at) FROM vendor_sheet WHERE vendor_id IS NOT NULL)
