"""Declared schemas of the three source tables.

Sources are read with these schemas, never inferred.  Output labels map the
internal snake_case names to the Vietnamese headers report readers know.
"""

from __future__ import annotations

from pyspark.sql import types as T

STAFF = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("manager", T.StringType()),
    T.StructField("director", T.StringType()),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("paid_at", T.TimestampNTZType()),
    T.StructField("seller_phone", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("amount", T.DecimalType(20, 2)),
    T.StructField("sales_channel", T.StringType()),
    T.StructField("insurance_type", T.StringType()),
    T.StructField("policy_no", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

RATES = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("bonus_rate", T.DecimalType(9, 6)),
    T.StructField("conversion_rate", T.DecimalType(9, 6)),
])

SCHEMAS = {"staff": STAFF, "payments": PAYMENTS, "rates": RATES}

# Column headers of the delivered reports, as the sales team reads them
# (Vietnamese).  Columns not listed keep their own name.
LABELS = {
    "code": "Code",
    "name": "Họ tên",
    "title": "Chức danh",
    "channel": "Channel",
    "manager": "QUẢN LÝ CẤP 1 (BDM)",
    "director": "QUẢN LÝ CẤP 2 (BDD)",
    "started_at": "Thời gian bắt đầu",
    "start_date": "Thời gian bắt đầu",
    "paid_date": "Ngày thanh toán",
    "sales_channel": "Channel Sales",
    "product": "Sản phẩm",
    "provider": "Đối tác nhà bảo hiểm",
    "insurance_type": "Loại bảo hiểm",
    "amount": "Số tiền thanh toán",
    "net_revenue": "Doanh thu trước thuế",
    "today_amount": "Doanh số hôm nay",
    "est_bonus": "EST_Bonus",
    "converted_sales": "Doanh số qui đổi",
    "hire_target": "KPI tuyển dụng mới",
    "active_target": "KPI DSA Active",
    "sales_target": "KPI Phí bảo hiểm qui đổi",
    "headcount": "Số DSA thực tế",
    "new_hires": "Tuyển dụng mới DSA",
    "active_agents": "DSA Active",
    "sales_score": "%_KPI doanh số qui đổi",
    "recruit_score": "%_KPI tuyển dụng mới",
    "activity_score": "%_KPI DSA active",
    "prev_month_amount": "Tổng số tiền thanh toán tháng trước",
    "same_period_amount": "Số tiền thanh toán cùng kì",
    "total_score": "KPI tổng",
}

# The director report shows its total under a different header.
DIRECTOR_LABELS = {**LABELS, "total_score": "%_KPI tổng"}
