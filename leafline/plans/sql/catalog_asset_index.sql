-- uses: assets
SELECT page_id, feature_no, asset_no, item_id, make_timestamp(item_micros)::DATE AS item_date,
       asset_key, media_type, href, file_name
FROM assets
