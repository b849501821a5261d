"""Site specifications: which item key feeds which raw record field.

For embedded-state sites the keys are flat keys of each item; for JSON-LD
sites they may be dotted paths. Values are the portals' own source names.
"""

from __future__ import annotations

# Record field -> item key, per embedded-state or JSON-LD site.
ITEM_FIELDS = {
    "magicbricks": {
        "prop_id": "encId", "title": "propertyTitle", "price": "priceD", "price_raw": "price",
        "project": "prjname", "carpet_area": "carpetArea", "super_area": "ca", "floor": "floorNo",
        "total_floors": "floors", "locality": "lmtDName", "full_address": "psmAdd", "description": "seoDesc",
        "listing_url": "url", "furnished": "furnishedD", "bedroom": "bedroomD", "bathrooms": "bathD",
        "balconies": "balconiesD", "possession": "possStatusD", "developer": "devName", "image": "image",
        "all_images": "allImgPath", "price_per_sqft": "sqFtPrice", "transaction_type": "transactionTypeD",
        "user_type": "userType", "facing": "facingD", "flooring": "flooringTyD", "parking": "parkingD",
        "ownership_type": "OwnershipTypeD", "video_url": "pmtvLink", "modified_date": "modifiedDate",
        "image_count": "imageCount",
    },
    "99acres": {
        "prop_id": "SPID", "title": "PROP_HEADING", "price": "PRICE", "price_raw": "MAX_PRICE",
        "formatted_price": "FORMATTED_PRICE", "bedrooms": "BEDROOM_NUM", "bathrooms": "BATHROOM_NUM",
        "balconies": "BALCONY_NUM", "carpet_area": "CARPET_AREA", "carpet_sqft": "CARPET_SQFT",
        "super_area": "SUPERBUILTUP_AREA", "super_builtup_sqft": "SUPERBUILTUP_SQFT",
        "builtup_sqft": "BUILTUP_SQFT", "floor": "FLOOR_NUM", "total_floors": "TOTAL_FLOOR",
        "furnish": "FURNISH", "facing": "FACING", "property_type": "PROPERTY_TYPE", "locality": "LOCALITY",
        "city": "CITY", "description": "DESCRIPTION", "building_name": "BUILDING_NAME",
        "society_name": "SOCIETY_NAME", "listing_url": "PD_URL", "possession": "AVAILABILITY",
        "ownership": "VALUE_LABEL", "age": "AGE", "price_per_sqft": "PRICE_PER_UNIT_AREA",
        "photo_url": "PHOTO_URL", "medium_photo_url": "MEDIUM_PHOTO_URL", "property_images": "PROPERTY_IMAGES",
        "thumbnail_images": "THUMBNAIL_IMAGES", "property_videos": "PROPERTY_VIDEOS",
        "contact_name": "CONTACT_NAME", "register_date": "REGISTER_DATE", "top_usps": "TOP_USPS",
        "parking": "RESERVED_PARKING", "overlooking": "OVERLOOKING", "transaction_type": "TRANSACT_TYPE",
    },
    "squareyards": {
        "title": "name", "description": "description", "price": "offers.price", "price_display": "offers.price",
        "url": "url", "bedrooms": "numberOfRooms", "bathrooms": "numberOfBathroomsTotal",
        "floor_size": "floorSize", "floor_level": "floorlevel", "locality": "address.addressLocality",
        "sub_locality": "address.streetAddress", "city": "address.addressRegion",
        "latitude": "geo.latitude", "longitude": "geo.longitude", "image": "image",
    },
    "proptiger-flats": {
        "title": "title", "price": "price", "price_raw": "price", "location": "locality", "bhk": "bedroom",
        "area": "builtUpArea", "url": "url", "image": "image", "builder": "builderName",
        "furnishing": "furnishing", "bathrooms": "bathroom", "floor": "floorNo", "total_floors": "totalFloor",
        "possession": "possessionStatus",
    },
    "housing": {
        "title": "title", "price": "price", "location": "address", "bhk": "bedrooms", "area": "builtUpArea",
        "url": "url", "image": "images",
    },
    "makaan": {
        "title": "name", "description": "description", "price": "offers.price", "url": "url",
        "bedrooms": "numberOfRooms", "bathrooms": "numberOfBathroomsTotal", "floor_size": "floorSize",
        "locality": "address.addressLocality", "city": "address.addressRegion", "image": "image",
    },
    "nobroker": {
        "prop_id": "id", "title": "title", "price": "price", "location": "locality", "bhk": "bhk",
        "area": "builtUpArea", "url": "shareUrl", "image": "primaryImage", "furnished": "furnishing",
        "bathrooms": "bathrooms", "floor": "floor", "total_floors": "totalFloors",
        "property_type": "propertyType", "description": "description",
    },
}
