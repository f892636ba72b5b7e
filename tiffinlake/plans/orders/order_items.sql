WITH documents AS (
    SELECT order_id, try_cast(order_details AS JSON) AS document FROM app_orders
), lists AS (
    SELECT order_id, json_extract(document, ['$.items', '$.cart.lines', '$.basket']) AS candidates,
           list_position([json_type(candidate) FOR candidate IN candidates], 'ARRAY') AS layout
    FROM documents
), items AS (
    SELECT order_id, layout, unnest(candidates[layout]::JSON[]) AS item,
           generate_subscripts(candidates[layout]::JSON[], 1)::INTEGER AS item_position,
           if(layout = 3, 0.01, 1) AS unit
    FROM lists
)
SELECT order_id, item_position, layout,
       (item ->> ['$.name', '$.title', '$.product.name'])[layout] AS item_name,
       try_cast((item ->> ['$.qty', '$.quantity', '$.count'])[layout] AS INTEGER) AS quantity,
       (try_cast((item ->> ['$.price', '$.unit_price', '$.price_minor'])[layout] AS DECIMAL(24, 4))
        * unit)::DECIMAL(18, 4) AS unit_price,
       coalesce(try_cast(json_extract(item, ['$.customizations', '$.options', '$.extras'])[layout] AS VARCHAR[]), [])
           AS customizations,
       coalesce(try_cast([NULL, item ->> '$.discount', item ->> '$.discount_minor'][layout] AS DECIMAL(24, 4))
                * unit, 0)::DECIMAL(18, 4) AS discount_amount
FROM items
