-- An expression: the distinct, stripped, non-empty names in the delimited column name_list.
list_distinct([
    nullif(regexp_replace(item, '^[\s\pZ\v\x1c-\x1f\x85]+|[\s\pZ\v\x1c-\x1f\x85]+$', '', 'g'), '')
    FOR item IN string_split(name_list, ', ')
])
