"""Column lists of the typed tables produced by the loaders."""

from __future__ import annotations

SNAPSHOT_DATETIMES = (
    "data_collection_time", "signup_date", "is_booking_date", "pc_first_login_date", "pc_last_login_date",
    "first_trip_date_start", "first_trip_date_arrival", "last_trip_date_start", "last_trip_date_arrival",
)
SNAPSHOT_COUNTERS = (
    "license_count", "user_count", "vehicle_count", "trip_count_today", "trip_count_recent_2w",
    "trip_count_this_month", "trip_count_total",
)
SNAPSHOT_DISTANCES = ("first_trip_distance", "first_5_trips_distance", "last_trip_distance", "total_distance")
SNAPSHOT_FLAGS = (
    "is_trial_active", "has_app_login", "has_auto_trip_enabled", "has_auto_trip_used", "is_churned",
    "has_sample_vehicle", "has_sample_department", "has_sample_position",
)

# Output column order of the snapshot table.
SNAPSHOT_COLUMNS = (
    "snapshot_date", "company_code", "data_collection_time", "sequence_id", "company_name", "corporate_number",
    "signup_date", "signup_device", "contract_type", "contract_period", "pricing_plan",
    "license_count", "user_count", "vehicle_count", "trip_count_today", "trip_count_recent_2w",
    "trip_count_this_month", "trip_count_total",
    "first_trip_distance", "first_5_trips_distance", "last_trip_distance", "total_distance",
    "is_booking_date", "pc_first_login_date", "pc_last_login_date", "first_trip_date_start",
    "first_trip_date_arrival", "last_trip_date_start", "last_trip_date_arrival",
    "is_trial_active", "has_app_login", "has_auto_trip_enabled", "has_auto_trip_used", "is_churned",
    "has_sample_vehicle", "has_sample_department", "has_sample_position", "upload_date",
)

TRIP_COLUMNS = (
    "trip_id", "company_seq", "vehicle_seq", "department_seq", "distance", "gps_distance",
    "connected_car_distance", "merge_parent_seq", "gps_faked", "oil_amount", "toll_amount", "etc_amount",
    "user_uid", "purpose_code", "driving_type", "approval_status", "overlap_state", "connected_car_save",
    "app_version", "trip_date", "start_time", "stop_time", "created_at", "updated_at", "driving_time",
    "is_auto_start", "is_admin_created", "is_deleted", "is_merge_parent", "is_overlap_parent",
)

COMPANY_COLUMNS = (
    "company_seq", "plan_level", "invite_sms_count", "company_code", "company_name", "company_number",
    "business_type", "enabled_state", "join_path", "join_device", "coalition_company", "ga_client_id",
    "email_domain", "address_region", "setting_save_map_point", "setting_privacy_mode", "is_withdrawn",
    "signup_date", "last_login_at", "updated_at",
)

USER_COLUMNS = (
    "user_id", "company_seq", "department_seq", "role_seq", "user_uid", "origin_user_uid", "enabled_state",
    "email_domain", "is_withdrawn", "last_login_at", "last_login_date", "created_at", "updated_at",
)

PAYMENT_COLUMNS = (
    "payment_id", "company_seq", "license_count", "term_month", "total_amount", "discount_amount", "amount",
    "discount", "refund_amount", "plan_level", "use_credit", "return_credit", "contract_type", "state",
    "product_code", "contract_begin_date", "contract_end_date", "is_voucher", "is_admin_created",
    "is_deposit_confirmed", "created_at", "updated_at",
)

ADMIN_LOGIN_COLUMNS = (
    "login_id", "company_seq", "admin_cid", "user_uid", "platform", "browser", "browser_version", "referer",
    "error_message", "is_success", "created_at", "updated_at",
)

APP_LOGIN_COLUMNS = (
    "login_id", "user_uid", "device_id", "os_type", "os_version", "app_version", "country", "language",
    "device_model", "created_at",
)

TOMBSTONE_COLUMNS = ("trip_id", "company_seq", "trip_date", "updated_at")

RUN_LOG_COLUMNS = (
    "target_date", "job_name", "target_table", "status", "inserted_rows", "updated_rows", "rejected_rows",
    "error_message", "logged_at",
)
