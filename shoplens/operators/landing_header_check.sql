-- Mandatory sheet headers missing from each landed file (headers compared trimmed).
WITH m(h) AS (SELECT unnest(['商品链接Id', '商品链接SkuId', '订单来源', '客户编号', '客户名称', '渠道分类', '渠道平台',
  '销售渠道', '订单编号', '网店订单号（新）', '物流公司', '物流单号', '收货人', '地址', '电话', '大类', '货品名称',
  '货品编号', '单位', '数量', '销售额', '省', '市', '县', '发货时间', '成本金额', '快递费', '物流费', '运费', '辅料费用',
  '分摊费用', '利润']))
SELECT f.batch_no, m.h AS missing_header
FROM landing_files f, m
WHERE NOT list_contains(list_transform(f.headers, lambda x: trim(x)), m.h)
