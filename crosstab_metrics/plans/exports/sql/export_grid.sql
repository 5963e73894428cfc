SELECT export_id, record_no,
       list_resize(cells, greatest(width, len(cells))) AS cells,
       len(cells) > width AS too_long
FROM ${export_records}
