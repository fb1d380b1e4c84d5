"""Column names and layouts of the raw inputs and the conformed outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a raw catalog file, as named in its header line.
CATALOG_LABEL = "id"
CATALOG_CODE = "valor"
CATALOG_CREATED = "created_at"
CATALOG_FILE_COLUMNS = (CATALOG_LABEL, CATALOG_CODE, CATALOG_CREATED)
# Column that names the file a raw catalog line came from.
CATALOG_FILE = "catalog_file"

# Conformed catalog layout, in output order: label, code, creation time, group id and
# modification time. The warehouse tables fix these names.
DESC = "Caracteristica_Desc"
CODE = "Codigo_Caracteristica_Op"
CREATED = "Fecha_Creacion"
GROUP = "Grupo_Caracteristica_Id"
MODIFIED = "Fecha_Modificacion"
CONFORMED_COLUMNS = (DESC, CODE, CREATED, GROUP, MODIFIED)

CONFORMED_SCHEMA = T.StructType([
    T.StructField(DESC, T.StringType()),
    T.StructField(CODE, T.StringType()),
    T.StructField(CREATED, T.TimestampNTZType()),
    T.StructField(GROUP, T.IntegerType(), nullable=False),
    T.StructField(MODIFIED, T.TimestampNTZType()),
])

# Columns of the catalog manifest: one row per catalog file of a load.
MANIFEST_GROUP = "group_id"
MANIFEST_FILE = "file_name"
MANIFEST_SEPARATOR = "separator"
MANIFEST_DATASET = "dataset_name"

# The rating catalog is the group whose codes replace the users' rating labels, and
# group 0 is the directory that names every other group.
RATING_GROUP = 10
DIRECTORY_GROUP = 0

# The user source columns and their dimension names, in output order:
# age, creation time, update time, document number, document type, e-mail,
# household type, first name, full name, development rating, loyalty rating.
USER_RENAMES = (
    ("age", "Cant_Edad"),
    ("created_at", "Fecha_Creacion"),
    ("updated_at", "Fecha_Modificacion"),
    ("document", "Numero_Identificacion"),
    ("document_type", "Tipo_Identificacion_Cd"),
    ("email", "Email_Txt"),
    ("family_type", "Tipo_Familia_Txt"),
    ("first_name", "Primer_Nombre_Txt"),
    ("fullname", "Nombre_Completo_Txt"),
    ("vpc_desarrollo", "Vpc_Desarrollo_Op"),
    ("vpc_fidelizacion", "Vpc_Fidelizacion_Op"),
)
USER_SOURCE_COLUMNS = tuple(source for source, _ in USER_RENAMES)
USER_DIMENSION_COLUMNS = tuple(target for _, target in USER_RENAMES)
USER_ID = "user_id"
USER_DOCUMENT = "document"

# The two rating columns, in the source and in the dimension.
RATING_SOURCE_COLUMNS = ("vpc_desarrollo", "vpc_fidelizacion")
RATING_COLUMNS = ("Vpc_Desarrollo_Op", "Vpc_Fidelizacion_Op")
# Text that stands for a missing rating in the dimension.
MISSING_RATING = "-1"

USER_SOURCE_SCHEMA = T.StructType([
    T.StructField("age", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("document", T.StringType()),
    T.StructField("document_type", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("family_type", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("fullname", T.StringType()),
    T.StructField("vpc_desarrollo", T.StringType()),
    T.StructField("vpc_fidelizacion", T.StringType()),
])

USER_DIMENSION_SCHEMA = T.StructType([
    T.StructField(target, field.dataType)
    for (_, target), field in zip(USER_RENAMES, USER_SOURCE_SCHEMA.fields)
])

# Name of the user dimension's output dataset.
USER_DATASET = "UserLayout"
