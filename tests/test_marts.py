import os
from ledgerlake.plans import landing, marts
from ledgerlake.session import new_run_dir


def test_publishing_again_replaces_a_mart(spark, data_root):
    tables, root = os.path.join(data_root, "odd"), new_run_dir(spark, "test-marts")
    first = marts.company_master(spark, tables, root).count()
    assert marts.company_master(spark, tables, root).count() == first > 0


def test_document_schema_shows_unmapped_fields(spark, data_root):
    rows = {(r.feed, r.path): r for r in landing.document_schema(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert rows["data_blocks", "industryCodes.code"].mapped and rows["data_blocks", "duns"].mapped
    assert not rows["data_blocks", "industryCodes"].mapped and not rows["data_blocks", "tradeStyleNames"].mapped
    assert rows["data_blocks", "businessEntityType.dnbCode"].kinds[-2:] == ["number", "string"]
    assert rows["family_tree", "familyTreeMembers.duns"].mapped
