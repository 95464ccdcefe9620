"""Plain-SQL statements (DuckDB dialect) of the generator steps whose output is fixed, over the
``lineitem`` and ``part`` tables; the tests compare the Spark jobs with them."""

FIRST_PER_KEY_SQL = """
select * exclude (rn) from (
  select *, row_number() over (
      partition by l_orderkey, l_partkey
      order by l_linenumber nulls first, l_suppkey nulls first, l_quantity nulls first, l_discount nulls first,
               l_extendedprice nulls first, l_tax nulls first, l_returnflag nulls first,
               l_linestatus nulls first, l_shipdate nulls first) as rn
  from lineitem)
where rn = 1
"""

PRICE_LINES_SQL = f"""
with f as ({FIRST_PER_KEY_SQL}),
j as (
  select f.*, p.*, row_number() over (partition by f.l_orderkey order by f.l_partkey) as rk
  from f join part p on p.p_partkey = f.l_partkey
)
select l_orderkey + 1 as order_no, l_orderkey * 32 + rk as line_no,
  printf('SKU-%06d', p_partkey + 1) as sku,
  p_brand || ' ' || p_name as product_name, p_type as category,
  cast(trunc(l_quantity) as integer) as quantity,
  cast(p_retailprice as decimal(10,2)) as list_price,
  cast(cast(p_retailprice as decimal(10,2)) * (1 - cast(l_discount as decimal(3,2))) as decimal(10,2)) as unit_price
from j
"""

INJECT_DUPLICATES_SQL = f"""
with p as ({PRICE_LINES_SQL})
select line_no, 1 as copy from p
union all
select line_no, 2 as copy from p where line_no % 83 = 0
"""

SHUFFLE_ROWS_SQL = f"""
with d as ({INJECT_DUPLICATES_SQL})
select line_no, copy,
  row_number() over (order by md5(cast(line_no as varchar) || '-' || cast(copy as varchar)), line_no, copy) as src_row
from d
"""
